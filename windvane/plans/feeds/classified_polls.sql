-- Observation responses with their parsed body and the way in which their fetch ended.
SELECT * EXCLUDE (body),
       TRY_CAST(body AS JSON) AS document,
       CASE WHEN http_status IS NULL THEN 'unreachable'
            WHEN http_status = 404 THEN 'not_found'
            WHEN http_status = 503 THEN 'unavailable'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN json_type(document) = 'OBJECT'
                AND coalesce(json_type(document, '$.features'), 'NULL') IN ('ARRAY', 'NULL')
                THEN 'ok'
            ELSE 'bad_body' END AS fetch_class
FROM observation_responses
