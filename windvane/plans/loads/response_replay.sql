-- uses: checked_features, response_outcomes, upsert_stations, incremental_load
WITH failed AS (
    SELECT * FROM response_outcomes WHERE outcome NOT IN ('loaded', 'empty')
),
due AS (
    SELECT *, station_id IN (SELECT station_id FROM upsert_stations) AS known
    FROM checked_features SEMI JOIN failed USING (response_id)
    WHERE reason IS NOT NULL OR observation_timestamp <= TIMESTAMPTZ '2024-03-13 00:00:00+00'
),
judged AS (
    SELECT response_id, failed.requested_id, count(pos) AS kept,
           CASE WHEN failed.outcome = 'fetch_failed' THEN 'fetch_failed'
                WHEN count(reason) > 0 THEN 'invalid_feature'
                WHEN NOT bool_and(known) THEN 'unknown_station'
                ELSE 'loaded' END AS verdict
    FROM failed LEFT JOIN due USING (response_id)
    GROUP BY response_id, failed.requested_id, failed.outcome
),
inserted AS (
    SELECT max(response_id) AS response_id
    FROM due ANTI JOIN incremental_load USING (station_id, observation_timestamp)
    WHERE response_id IN (SELECT response_id FROM judged WHERE verdict = 'loaded')
    GROUP BY station_id, observation_timestamp
)
SELECT response_id, requested_id, verdict AS outcome,
       CASE WHEN verdict = 'loaded' THEN kept ELSE 0 END AS rows_offered,
       coalesce(n, 0) AS rows_inserted
FROM judged
LEFT JOIN (SELECT response_id, count(*) AS n FROM inserted GROUP BY response_id) USING (response_id)
