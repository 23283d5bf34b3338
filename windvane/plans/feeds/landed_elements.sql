-- uses: classified_polls
-- The elements of every readable response's features.
WITH arrays AS (
    SELECT response_id, requested_id, json_extract(document, '$.features[*]') AS features
    FROM classified_polls
    WHERE fetch_class = 'ok'
)
SELECT response_id, requested_id,
       CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS pos,
       json_extract(unnest(features), '$.properties') AS properties
FROM arrays
