-- uses: ranked_wind_changes
SELECT station_id,
       wind_speed_change AS max_wind_speed_change,
       previous_timestamp AS first_observation,
       observation_timestamp AS last_observation
FROM ranked_wind_changes
WHERE change_rank = 1
