-- uses: measure_values
WITH last_week AS (
    SELECT station_id, coalesce(station_timezone, '') AS zone_name, measure, value,
           CAST(round(value * 100) AS HUGEINT) AS scaled
    FROM measure_values
    LEFT JOIN stations USING (station_id)
    WHERE utc >= TIMESTAMP '2024-03-04' AND utc < TIMESTAMP '2024-03-11'
)
SELECT CASE WHEN station_id IS NOT NULL THEN 'station'
            WHEN zone_name IS NOT NULL THEN 'zone'
            ELSE 'network' END AS group_level,
       coalesce(station_id, zone_name, 'all') AS group_key,
       measure,
       count(*) AS readings,
       count(DISTINCT station_id) AS station_count,
       min(value) AS min_value,
       max(value) AS max_value,
       sign(sum(scaled))
           * ((2 * abs(sum(scaled)) + count(scaled)) // (2 * count(scaled))) / 100 AS avg_value
FROM last_week
GROUP BY GROUPING SETS ((measure, station_id), (measure, zone_name), (measure))
