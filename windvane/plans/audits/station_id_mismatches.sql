-- uses: checked_features, flatten_stations
WITH canonical AS (
    SELECT requested_id, arg_max(station_id, response_id) AS canonical_id
    FROM flatten_stations
    WHERE fetch_class = 'ok'
    GROUP BY requested_id
)
SELECT requested_id, station_id AS reported_id, canonical_id,
       station_id <> requested_id AS breaks_cursor,
       coalesce(station_id <> canonical_id, false) AS breaks_reference,
       count(*) AS feature_count
FROM checked_features
LEFT JOIN canonical USING (requested_id)
WHERE reason IS NULL AND (breaks_cursor OR breaks_reference)
GROUP BY ALL
