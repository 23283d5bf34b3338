WITH intervals AS (
    SELECT station_id,
           lag(observation_timestamp) OVER in_order AS gap_start,
           observation_timestamp AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM weather_observations
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observation_timestamp)
    QUALIFY gap_start IS NOT NULL
), habits AS (
    SELECT station_id, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual
    FROM intervals
    GROUP BY station_id
)
SELECT station_id, gap_start, gap_end, micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM intervals
JOIN habits USING (station_id)
WHERE micros > 3600000000 AND micros > 3 * usual
