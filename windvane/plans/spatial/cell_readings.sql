-- uses: utc_readings
-- Every temperature of a located station, with its date and one-degree cell.
SELECT CAST(utc AS DATE) AS observation_date,
       CAST(CASE WHEN latitude = 90 THEN 89 ELSE floor(latitude) END AS INTEGER) AS cell_lat,
       CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude) END AS INTEGER) AS cell_lon,
       station_id, hundredths
FROM utc_readings
JOIN stations USING (station_id)
WHERE temperature IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
