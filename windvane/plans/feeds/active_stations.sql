-- uses: landed_elements, kept_features, latest_lookups
SELECT requested_id, count(landed.pos) AS landed_features, count(kept.pos) AS kept_features,
       count(kept.pos) > 0 AS active,
       active AND requested_id IN (
           SELECT requested_id FROM latest_lookups WHERE fetch_class = 'ok'
       ) AS refreshed
FROM observation_responses
LEFT JOIN landed_elements AS landed USING (response_id, requested_id)
LEFT JOIN kept_features AS kept USING (response_id, requested_id, pos)
GROUP BY requested_id
