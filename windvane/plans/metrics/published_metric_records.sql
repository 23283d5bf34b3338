-- uses: avg_temperature_last_week, max_wind_speed_change
-- The members of the exported records. The JSON text itself may be spelled in many ways.
WITH metrics (metric, station_id, metric_value, first_at, last_at) AS (
    SELECT 'avg_temperature', * FROM avg_temperature_last_week
    UNION ALL
    SELECT 'max_wind_speed_change', * FROM max_wind_speed_change
)
SELECT metric, station_id, metric_value,
       replace(strftime(make_timestamp(epoch_us(first_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
               '.000000', '') AS first_observation,
       replace(strftime(make_timestamp(epoch_us(last_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
               '.000000', '') AS last_observation
FROM metrics
