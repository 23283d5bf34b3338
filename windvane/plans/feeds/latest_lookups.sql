-- uses: flatten_stations
-- The highest-numbered station response of each requested id, readable or not.
SELECT *
FROM flatten_stations
QUALIFY response_id = max(response_id) OVER (PARTITION BY requested_id)
