SELECT station_id, observation_timestamp, 'humidity_out_of_range' AS violation,
       relative_humidity AS bad_value
FROM weather_observations WHERE relative_humidity < 0 OR relative_humidity > 100
UNION ALL
SELECT station_id, observation_timestamp, 'negative_wind', wind_speed
FROM weather_observations WHERE wind_speed < 0
UNION ALL
SELECT station_id, observation_timestamp, 'negative_precipitation', precipitation_last_hour
FROM weather_observations WHERE precipitation_last_hour < 0
UNION ALL
SELECT station_id, observation_timestamp, 'dewpoint_above_temperature', dewpoint
FROM weather_observations WHERE dewpoint > temperature
