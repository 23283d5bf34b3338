-- uses: measure_values
SELECT station_id, measure, station_name,
       value AS measure_value,
       observation_timestamp AS observed_at,
       (epoch_us(TIMESTAMP '2024-03-13') - epoch_us(utc)) // 1000000 AS age_seconds
FROM measure_values
LEFT JOIN stations USING (station_id)
WHERE utc <= TIMESTAMP '2024-03-13'
QUALIFY row_number() OVER (PARTITION BY station_id, measure ORDER BY utc DESC) = 1
