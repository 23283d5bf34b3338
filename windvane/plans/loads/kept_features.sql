-- uses: checked_features, latest_observation
-- The landed features that count for a load: invalid ones, and valid ones inside their window.
SELECT features.*
FROM checked_features AS features
LEFT JOIN latest_observation AS marks ON marks.station_id = features.requested_id
WHERE reason IS NOT NULL
    OR observation_timestamp BETWEEN
        coalesce(marks.latest_observation + INTERVAL 1 SECOND, TIMESTAMPTZ '2024-03-06 00:00:00+00')
        AND TIMESTAMPTZ '2024-03-13 00:00:00+00'
