WITH versions AS (
    SELECT DISTINCT *
    FROM observation_batches UNPIVOT INCLUDE NULLS (new_value FOR measure IN (
        temperature, dewpoint, wind_speed,
        barometric_pressure, relative_humidity, precipitation_last_hour
    ))
    WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
)
SELECT load_seq, pos, measure, station_id, observation_timestamp,
       lag(new_value) OVER in_order AS old_value, new_value
FROM versions
WINDOW in_order AS (PARTITION BY station_id, observation_timestamp, measure ORDER BY load_seq, pos)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
