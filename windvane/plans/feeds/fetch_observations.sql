-- uses: classified_polls, latest_observation
WITH windows AS (
    SELECT station_id,
           coalesce(marks.latest_observation + INTERVAL 1 SECOND,
                    TIMESTAMPTZ '2024-03-06 00:00:00+00') AS opens_at
    FROM stations
    LEFT JOIN latest_observation AS marks USING (station_id)
), answers AS (
    SELECT * FROM classified_polls
    QUALIFY response_id = max(response_id) OVER (PARTITION BY requested_id)
)
SELECT station_id,
       '/stations/' || station_id || '/observations' AS request_path,
       replace(strftime(make_timestamp(epoch_us(opens_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
               '.000000', '') AS start_param,
       '2024-03-13T00:00:00+00:00' AS end_param,
       CASE WHEN response_id IS NULL THEN 404 ELSE coalesce(http_status, 503) END AS http_status,
       CASE WHEN fetch_class = 'ok'
            THEN CAST(coalesce(json_array_length(document, '$.features'), 0) AS INTEGER)
            END AS feature_count
FROM windows
LEFT JOIN answers ON requested_id = station_id
