-- uses: utc_readings
SELECT station_id, observation_timestamp, wind_speed
FROM utc_readings
WHERE wind_speed IS NOT NULL AND utc >= TIMESTAMP '2024-03-06'
