-- uses: classified_polls, kept_features, latest_lookups, station_refresh
-- The load's report, less its free-text message.
WITH tallies AS (
    SELECT response_id, count(*) AS kept, count(reason) AS invalid,
           count(*) - count(known.station_id) AS strangers
    FROM kept_features
    LEFT JOIN station_refresh AS known ON known.station_id = kept_features.station_id
    GROUP BY response_id
)
SELECT polls.response_id, polls.requested_id,
       CASE WHEN polls.requested_id IN (SELECT station_id FROM weather_observations)
            THEN 'incremental' ELSE 'first' END AS load_mode,
       CASE WHEN polls.fetch_class <> 'ok' THEN 'fetch_failed'
            WHEN kept IS NULL THEN 'empty'
            WHEN lookups.fetch_class IS DISTINCT FROM 'ok' THEN 'station_fetch_failed'
            WHEN invalid > 0 THEN 'invalid_feature'
            WHEN strangers > 0 THEN 'unknown_station'
            ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN kept ELSE 0 END AS rows_upserted
FROM classified_polls AS polls
LEFT JOIN tallies ON tallies.response_id = polls.response_id
LEFT JOIN latest_lookups AS lookups ON lookups.requested_id = polls.requested_id
