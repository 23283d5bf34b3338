-- uses: document_changes, latest_observation
SELECT station_id, observation_timestamp,
       CASE WHEN changed_measures IS NULL THEN 'missing' ELSE 'changed' END AS finding,
       document_id, changed_measures
FROM document_changes
JOIN latest_observation AS marks USING (station_id)
WHERE observation_timestamp < marks.latest_observation + INTERVAL 1 SECOND
    AND changed_measures IS DISTINCT FROM 0
