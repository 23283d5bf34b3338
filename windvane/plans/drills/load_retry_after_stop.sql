-- uses: station_refresh, incremental_load
SELECT station_id, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
       later.latest_observation
FROM station_refresh
LEFT JOIN (
    SELECT station_id, count(*) AS rows_before FROM weather_observations GROUP BY station_id
) USING (station_id)
LEFT JOIN (
    SELECT station_id, count(*) AS rows_after, max(observation_timestamp) AS latest_observation
    FROM incremental_load
    GROUP BY station_id
) AS later USING (station_id)
