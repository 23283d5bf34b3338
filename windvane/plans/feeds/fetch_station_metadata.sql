-- uses: landed_elements, latest_lookups
SELECT active.requested_id,
       CASE WHEN response_id IS NULL THEN 404 ELSE http_status END AS http_status,
       fetch_class IS NOT DISTINCT FROM 'ok' AS readable,
       station_id, station_name, station_timezone, latitude, longitude
FROM (SELECT DISTINCT requested_id FROM landed_elements) AS active
LEFT JOIN latest_lookups USING (requested_id)
LEFT JOIN station_responses USING (response_id)
