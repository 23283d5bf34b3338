-- uses: utc_readings
WITH pairs AS (
    SELECT CAST(midnight AS DATE) AS report_date, station_id,
           abs(wind_speed - lag(wind_speed) OVER in_order) AS change,
           lag(observation_timestamp) OVER in_order AS first_observation,
           observation_timestamp AS last_observation
    FROM generate_series(TIMESTAMP '2024-02-19', TIMESTAMP '2024-03-13', INTERVAL 1 DAY)
        AS reports (midnight)
    JOIN utc_readings ON utc BETWEEN midnight - INTERVAL 7 DAY AND midnight
    WHERE wind_speed IS NOT NULL
    WINDOW in_order AS (PARTITION BY midnight, station_id ORDER BY utc)
)
SELECT report_date, station_id, round(change, 2) AS max_wind_speed_change,
       first_observation, last_observation
FROM pairs
WHERE change IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_date, station_id ORDER BY change DESC, last_observation
) = 1
