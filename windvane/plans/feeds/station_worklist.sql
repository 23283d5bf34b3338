WITH parsed AS (
    SELECT request_id, default_selector,
           TRY_CAST(coalesce(nullif(body, ''), 'null') AS JSON) AS document,
           json_extract(document, '$.station_ids') AS chosen,
           TRY_CAST(default_selector AS JSON) AS configured
    FROM load_requests
), judged AS (
    SELECT *,
           CASE WHEN coalesce(json_type(document), '') NOT IN ('OBJECT', 'NULL') THEN 'bad_request'
                WHEN json_type(chosen) = 'VARCHAR' THEN 'explicit'
                WHEN json_type(chosen) = 'ARRAY'
                    AND list_has_all(['VARCHAR'], json_type(chosen, '$[*]')) THEN 'explicit'
                WHEN json_type(chosen) <> 'NULL' THEN 'bad_request'
                WHEN default_selector <> '' THEN 'default'
                ELSE 'no_default' END AS outcome,
           CASE outcome WHEN 'explicit' THEN chosen WHEN 'default' THEN configured END AS selector
    FROM parsed
), listed AS (
    SELECT request_id,
           CASE WHEN json_type(selector) = 'VARCHAR' THEN [selector ->> '$']
                WHEN json_type(selector) = 'ARRAY' THEN
                    [x ->> '$' FOR x IN json_extract(selector, '$[*]') IF json_type(x) = 'VARCHAR']
                WHEN outcome = 'default' THEN [default_selector] END AS ids
    FROM judged
), mentions AS (
    SELECT request_id, unnest(ids) AS requested_id, generate_subscripts(ids, 1) AS place FROM listed
), numbered AS (
    SELECT request_id, requested_id,
           row_number() OVER (PARTITION BY request_id ORDER BY min(place)) AS list_order
    FROM mentions
    GROUP BY request_id, requested_id
)
SELECT request_id, CAST(coalesce(list_order, 0) AS INTEGER) AS list_order, requested_id, outcome
FROM judged
LEFT JOIN numbered USING (request_id)
