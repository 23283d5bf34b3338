WITH pairs AS (
    SELECT station_id, observation_timestamp,
           lag(observation_timestamp) OVER in_order AS previous_timestamp,
           wind_speed,
           lag(wind_speed) OVER in_order AS previous_wind_speed
    FROM weather_observations
    WHERE wind_speed IS NOT NULL AND observation_timestamp >= TIMESTAMPTZ '2024-03-06 00:00:00+00'
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observation_timestamp)
)
SELECT *,
       round(abs(wind_speed - previous_wind_speed), 2) AS wind_speed_change,
       row_number() OVER (
           PARTITION BY station_id
           ORDER BY abs(wind_speed - previous_wind_speed) DESC, observation_timestamp
       ) AS change_rank
FROM pairs
WHERE previous_timestamp IS NOT NULL
