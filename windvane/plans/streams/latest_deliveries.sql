-- The last delivered version of every reading, whatever else its batch holds.
SELECT station_id, observation_timestamp,
       temperature, dewpoint, wind_speed,
       barometric_pressure, relative_humidity, precipitation_last_hour,
       load_seq, pos
FROM observation_batches
WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, observation_timestamp ORDER BY load_seq DESC, pos DESC
) = 1
