-- uses: station_distances, avg_temperature_last_week
WITH nearest AS (
    SELECT pairs.station_id, avg_temperature
    FROM station_distances AS pairs
    JOIN avg_temperature_last_week AS means ON means.station_id = neighbour_id
    QUALIFY row_number() OVER (
        PARTITION BY pairs.station_id ORDER BY distance_km, neighbour_id
    ) <= 5
), around AS (
    SELECT station_id, count(*) AS found,
           list(avg_temperature ORDER BY avg_temperature)[(count(*) + 1) // 2] AS neighbour_median
    FROM nearest
    GROUP BY station_id
)
SELECT station_id, avg_temperature, CAST(coalesce(found, 0) AS INTEGER) AS neighbour_count,
       neighbour_median, round(avg_temperature - neighbour_median, 2) AS deviation
FROM avg_temperature_last_week
JOIN stations USING (station_id)
LEFT JOIN around USING (station_id)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
