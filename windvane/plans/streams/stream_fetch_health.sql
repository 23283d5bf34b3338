WITH memberships AS (
    SELECT http_status,
           time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM observation_responses
)
SELECT window_start,
       count(*) AS response_count,
       count(*) - count(*) FILTER (http_status BETWEEN 200 AND 299) AS failed_count,
       count(*) - count(http_status) AS unreachable_count,
       failed_count / response_count AS failure_rate
FROM memberships
GROUP BY window_start
