SELECT station_id, max(observation_timestamp) AS latest_observation
FROM weather_observations
GROUP BY station_id
