-- uses: kept_features, response_outcomes
WITH winners AS (
    SELECT * EXCLUDE (response_id, pos, requested_id, reason)
    FROM kept_features
    WHERE response_id IN (SELECT response_id FROM response_outcomes WHERE outcome = 'loaded')
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observation_timestamp ORDER BY response_id DESC, pos DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM weather_observations ANTI JOIN winners USING (station_id, observation_timestamp)
