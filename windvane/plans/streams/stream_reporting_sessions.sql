-- uses: latest_deliveries
WITH pauses AS (
    SELECT station_id, observation_timestamp AS seen_at,
           seen_at > lag(observation_timestamp) OVER in_order + INTERVAL 4 HOUR AS is_break
    FROM latest_deliveries
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observation_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY station_id ORDER BY seen_at) AS spell
    FROM pauses
)
SELECT station_id, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS readings
FROM numbered
GROUP BY station_id, spell
