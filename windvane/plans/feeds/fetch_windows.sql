-- uses: station_worklist, latest_observation
SELECT request_id, requested_id, marks.latest_observation,
       CASE WHEN marks.station_id IS NULL THEN 'first' ELSE 'incremental' END AS load_mode,
       coalesce(marks.latest_observation + INTERVAL 1 SECOND, requested_at - INTERVAL 168 HOUR)
           AS window_start,
       requested_at AS window_end
FROM station_worklist
JOIN load_requests USING (request_id)
LEFT JOIN latest_observation AS marks ON marks.station_id = requested_id
WHERE requested_id IS NOT NULL
