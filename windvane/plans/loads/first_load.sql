-- uses: checked_features, latest_lookups
WITH kept AS (
    SELECT features.*, lookups.station_id AS canonical_id
    FROM checked_features AS features
    JOIN latest_lookups AS lookups USING (requested_id)
    WHERE lookups.fetch_class = 'ok'
        AND (reason IS NOT NULL OR observation_timestamp
            BETWEEN TIMESTAMPTZ '2024-03-06 00:00:00+00' AND TIMESTAMPTZ '2024-03-13 00:00:00+00')
), failed AS (
    SELECT response_id FROM kept
    WHERE reason IS NOT NULL OR station_id NOT IN (SELECT canonical_id FROM kept)
)
SELECT * EXCLUDE (response_id, pos, requested_id, reason, canonical_id)
FROM kept
ANTI JOIN failed USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY station_id, observation_timestamp ORDER BY response_id DESC, pos DESC
) = 1
