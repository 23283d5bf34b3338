-- uses: classified_polls, flatten_stations
WITH fetches AS (
    SELECT 'observations' AS endpoint, fetched_at, fetch_class, requested_id FROM classified_polls
    UNION ALL
    SELECT 'station', fetched_at, fetch_class, requested_id
    FROM flatten_stations
    JOIN station_responses USING (response_id, requested_id)
)
SELECT endpoint, time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, fetch_class,
       count(*) AS response_count, count(DISTINCT requested_id) AS id_count
FROM fetches
GROUP BY ALL
