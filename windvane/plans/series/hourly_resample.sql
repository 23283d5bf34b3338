-- uses: utc_readings
WITH spans AS (
    SELECT station_id, utc AS start_at, hundredths AS start_value,
           lead(utc) OVER in_order AS end_at, lead(hundredths) OVER in_order AS end_value
    FROM utc_readings
    WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY utc)
    QUALIFY end_at <= start_at + INTERVAL 6 HOUR
), crossed AS (
    SELECT *,
           unnest(range(date_trunc('hour', start_at) + INTERVAL 1 HOUR, end_at, INTERVAL 1 HOUR))
               AS whole_hour
    FROM spans
), weighted AS (
    SELECT station_id, whole_hour, epoch_us(end_at) - epoch_us(start_at) AS span,
           start_value * span
               + (end_value - start_value) * (epoch_us(whole_hour) - epoch_us(start_at)) AS total
    FROM crossed
)
SELECT station_id, timezone('UTC', whole_hour) AS hour_start,
       sign(total) * ((2 * abs(total) + span) // (2 * span)) / 100 AS temperature,
       true AS interpolated
FROM weighted
UNION ALL
SELECT station_id, observation_timestamp, temperature, false
FROM utc_readings
WHERE temperature IS NOT NULL AND utc = date_trunc('hour', utc)
