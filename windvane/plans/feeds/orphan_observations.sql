SELECT station_id,
       count(*) AS orphan_rows,
       count(DISTINCT load_seq) AS batch_count,
       min(load_seq) AS first_load_seq,
       min(observation_timestamp) AS first_observation,
       max(observation_timestamp) AS last_observation
FROM (SELECT DISTINCT * FROM observation_batches)
ANTI JOIN stations USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY station_id
