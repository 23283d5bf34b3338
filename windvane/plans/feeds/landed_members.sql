-- uses: landed_elements
-- The six measure members of every element, each with its value if that is a finite number.
WITH members AS (
    SELECT response_id, pos,
           unnest(['temperature',
                   'dewpoint',
                   'wind_speed',
                   'barometric_pressure',
                   'relative_humidity',
                   'precipitation_last_hour']) AS measure,
           unnest(json_extract(properties, [
               '$.temperature',
               '$.dewpoint',
               '$.windSpeed',
               '$.barometricPressure',
               '$.relativeHumidity',
               '$.precipitationLastHour'])) AS member
    FROM landed_elements
    WHERE properties IS NOT NULL
)
SELECT *,
       CASE WHEN json_type(member, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND isfinite(TRY_CAST(member ->> '$.value' AS DOUBLE))
            THEN TRY_CAST(member ->> '$.value' AS DOUBLE) END AS value,
       coalesce(json_type(member), 'NULL') NOT IN ('NULL', 'OBJECT')
           OR (coalesce(json_type(member, '$.value'), 'NULL') <> 'NULL' AND value IS NULL) AS is_bad
FROM members
