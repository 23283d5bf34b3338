-- uses: latest_deliveries
WITH pairs AS (
    SELECT station_id,
           abs(wind_speed - lag(wind_speed) OVER in_order) AS change,
           lag(observation_timestamp) OVER in_order AS first_observation,
           observation_timestamp AS last_observation
    FROM latest_deliveries
    WHERE wind_speed IS NOT NULL AND observation_timestamp >= TIMESTAMPTZ '2024-03-06 00:00:00+00'
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observation_timestamp)
)
SELECT station_id, round(change, 2) AS max_wind_speed_change, first_observation, last_observation
FROM pairs
WHERE change IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY change DESC, last_observation) = 1
