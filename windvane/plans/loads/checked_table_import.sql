WITH dump AS (
    SELECT * FROM weather_observations
    UNION ALL BY NAME
    SELECT * EXCLUDE (load_seq, pos, requested_id, received_at) FROM observation_batches
), judged AS (
    SELECT coalesce(station_id, '') AS station_id,
           CASE WHEN dump.station_id IS NULL OR observation_timestamp IS NULL THEN 'null_key'
                WHEN dump.station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
                WHEN count(*) OVER same_key > count(*) OVER same_row THEN 'conflict'
                WHEN row_number() OVER same_key = 1 THEN 'stored'
                ELSE 'copy' END AS disposition
    FROM dump
    WINDOW same_key AS (PARTITION BY dump.station_id, observation_timestamp),
           same_row AS (
               PARTITION BY dump.station_id, observation_timestamp, temperature, dewpoint,
                            wind_speed, barometric_pressure, relative_humidity,
                            precipitation_last_hour
           )
)
SELECT station_id, disposition, count(*) AS row_count
FROM judged
GROUP BY ALL
