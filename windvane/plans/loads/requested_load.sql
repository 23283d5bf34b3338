-- uses: station_worklist, kept_features, latest_lookups
WITH demand AS (
    SELECT requested_id, count(*) AS request_count
    FROM station_worklist
    WHERE requested_id IS NOT NULL
    GROUP BY requested_id
), kept AS (
    SELECT features.*, lookups.station_id AS canonical_id
    FROM kept_features AS features
    JOIN latest_lookups AS lookups USING (requested_id)
    WHERE lookups.fetch_class = 'ok' AND requested_id IN (SELECT requested_id FROM demand)
), failed AS (
    SELECT response_id FROM kept
    WHERE reason IS NOT NULL
        OR station_id NOT IN (SELECT canonical_id FROM kept UNION SELECT station_id FROM stations)
)
SELECT requested_id, request_count, count(pos) AS rows_upserted
FROM demand
LEFT JOIN (SELECT * FROM kept ANTI JOIN failed USING (response_id)) USING (requested_id)
GROUP BY requested_id, request_count
