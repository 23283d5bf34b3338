WITH judged AS (
    SELECT station_id, observation_timestamp AS moment,
           moment >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
               OR moment = max(observation_timestamp) OVER (PARTITION BY station_id) AS stays
    FROM weather_observations
)
SELECT station_id,
       count(*) FILTER (stays) AS rows_kept,
       count(*) FILTER (NOT stays) AS rows_retired,
       min(moment) FILTER (stays) AS earliest_kept,
       max(moment) AS latest_observation,
       max(moment) FILTER (NOT stays) AS latest_retired
FROM judged
GROUP BY station_id
