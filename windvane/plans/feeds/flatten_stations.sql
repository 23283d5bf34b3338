WITH classified AS (
    SELECT response_id, requested_id,
           CASE WHEN http_status IS NULL THEN 'unreachable'
                WHEN http_status = 404 THEN 'not_found'
                WHEN http_status = 503 THEN 'unavailable'
                WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN 'ok'
                ELSE 'bad_body' END AS fetch_class,
           CASE WHEN fetch_class = 'ok' THEN TRY_CAST(body AS JSON) END AS usable
    FROM station_responses
)
SELECT response_id, requested_id, fetch_class,
       CASE WHEN json_type(usable, '$.properties.stationIdentifier') = 'VARCHAR'
                AND (usable ->> '$.properties.stationIdentifier') <> ''
            THEN usable ->> '$.properties.stationIdentifier'
            WHEN fetch_class = 'ok' THEN requested_id END AS station_id,
       CASE WHEN json_type(usable, '$.properties.name') = 'VARCHAR'
            THEN usable ->> '$.properties.name' END AS station_name,
       CASE WHEN json_type(usable, '$.properties.timeZone') = 'VARCHAR'
            THEN usable ->> '$.properties.timeZone' END AS station_timezone,
       CASE WHEN json_type(usable, '$.geometry.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND isfinite(TRY_CAST(usable ->> '$.geometry.coordinates[1]' AS DOUBLE))
            THEN TRY_CAST(usable ->> '$.geometry.coordinates[1]' AS DOUBLE) END AS latitude,
       CASE WHEN json_type(usable, '$.geometry.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND isfinite(TRY_CAST(usable ->> '$.geometry.coordinates[0]' AS DOUBLE))
            THEN TRY_CAST(usable ->> '$.geometry.coordinates[0]' AS DOUBLE) END AS longitude
FROM classified
