-- uses: kept_features, latest_lookups
WITH refreshed AS (
    SELECT station_id, station_name, station_timezone, latitude, longitude
    FROM latest_lookups
    WHERE fetch_class = 'ok' AND requested_id IN (SELECT requested_id FROM kept_features)
    QUALIFY response_id = max(response_id) OVER (PARTITION BY station_id)
)
SELECT * FROM refreshed
UNION ALL
SELECT * FROM stations ANTI JOIN refreshed USING (station_id)
