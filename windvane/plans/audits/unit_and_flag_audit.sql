-- uses: checked_features, landed_members
WITH counts AS (
    SELECT station_id, measure,
           CASE WHEN json_type(member, '$.unitCode') = 'VARCHAR'
                THEN member ->> '$.unitCode' ELSE '' END AS unit_code,
           CASE WHEN json_type(member, '$.qualityControl') = 'VARCHAR'
                THEN member ->> '$.qualityControl' ELSE '' END AS quality_flag,
           count(*) AS value_count, min(value) AS min_value, max(value) AS max_value
    FROM checked_features
    JOIN landed_members USING (response_id, pos)
    WHERE reason IS NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       count(DISTINCT nullif(unit_code, '')) OVER (PARTITION BY station_id, measure) > 1
           AS mixed_units
FROM counts
