SELECT stations.*,
       count(observation_timestamp) AS readings,
       min(observation_timestamp) AS first_observation,
       max(observation_timestamp) AS last_observation,
       min(temperature) AS min_temperature,
       max(wind_speed) AS max_wind_speed
FROM stations
LEFT JOIN weather_observations USING (station_id)
GROUP BY ALL
