-- uses: utc_readings
SELECT station_id,
       sign(sum(hundredths))
           * ((2 * abs(sum(hundredths)) + count(hundredths)) // (2 * count(hundredths))) / 100
           AS avg_temperature,
       min(observation_timestamp) AS first_observation,
       max(observation_timestamp) AS last_observation
FROM utc_readings
WHERE temperature IS NOT NULL AND utc >= TIMESTAMP '2024-03-04' AND utc < TIMESTAMP '2024-03-11'
GROUP BY station_id
