-- uses: measure_values
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY station_id, measure ORDER BY utc)
               - row_number() OVER (PARTITION BY station_id, measure, value ORDER BY utc) AS run
    FROM measure_values
    WHERE measure IN ('temperature', 'wind_speed', 'relative_humidity')
)
SELECT station_id, measure,
       min(observation_timestamp) AS run_start, max(observation_timestamp) AS run_end,
       value AS stuck_value, count(*) AS readings
FROM numbered
GROUP BY station_id, measure, value, run
HAVING count(*) >= 6 AND max(utc) >= min(utc) + INTERVAL 12 HOUR
