-- uses: utc_readings
SELECT station_id,
       max(observation_timestamp) AS latest_observation,
       CASE WHEN max(utc) IS NULL THEN 'never_loaded'
            WHEN max(utc) > TIMESTAMP '2024-03-13' THEN 'blocked'
            WHEN max(utc) < TIMESTAMP '2024-03-12' THEN 'stale'
            ELSE 'current' END AS cursor_state,
       count(*) FILTER (utc > TIMESTAMP '2024-03-13') AS future_rows,
       max(observation_timestamp) FILTER (utc <= TIMESTAMP '2024-03-13') AS last_past_observation
FROM stations
LEFT JOIN utc_readings USING (station_id)
GROUP BY station_id
