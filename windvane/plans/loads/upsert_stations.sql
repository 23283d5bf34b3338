-- uses: flatten_stations
WITH incoming AS (
    SELECT station_id, station_name, station_timezone, latitude, longitude
    FROM flatten_stations
    WHERE fetch_class = 'ok'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id)
)
SELECT incoming.*,
       CASE WHEN held.station_id IS NULL THEN 'inserted'
            WHEN incoming IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM incoming
LEFT JOIN stations AS held ON held.station_id = incoming.station_id
UNION ALL
SELECT *, 'unchanged' FROM stations ANTI JOIN incoming USING (station_id)
