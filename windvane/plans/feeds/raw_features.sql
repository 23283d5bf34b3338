-- uses: landed_elements, landed_members
WITH measures AS (
    SELECT response_id, pos, bool_or(is_bad) AS bad_measure,
           max(value) FILTER (measure = 'temperature') AS temperature,
           max(value) FILTER (measure = 'dewpoint') AS dewpoint,
           max(value) FILTER (measure = 'wind_speed') AS wind_speed,
           max(value) FILTER (measure = 'barometric_pressure') AS barometric_pressure,
           max(value) FILTER (measure = 'relative_humidity') AS relative_humidity,
           max(value) FILTER (measure = 'precipitation_last_hour') AS precipitation_last_hour
    FROM landed_members
    GROUP BY response_id, pos
)
SELECT response_id, pos, requested_id,
       CASE WHEN json_type(properties, '$.station') = 'VARCHAR'
            THEN properties ->> '$.station' END AS station_url,
       CASE WHEN json_type(properties, '$.timestamp') = 'VARCHAR'
            THEN properties ->> '$.timestamp' END AS timestamp_text,
       coalesce(json_type(properties, '$.timestamp'), 'NULL') <> 'NULL' AS timestamp_given,
       measures.* EXCLUDE (response_id, pos)
FROM landed_elements
LEFT JOIN measures USING (response_id, pos)
