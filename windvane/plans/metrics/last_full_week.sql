-- uses: utc_readings
SELECT station_id, observation_timestamp, temperature
FROM utc_readings
WHERE temperature IS NOT NULL AND utc >= TIMESTAMP '2024-03-04' AND utc < TIMESTAMP '2024-03-11'
