-- uses: latest_deliveries
SELECT station_id,
       CAST(date_trunc('week', make_timestamp(epoch_us(observation_timestamp))) AS DATE)
           AS week_start,
       count(*) AS readings,
       sign(sum(hundredths))
           * ((2 * abs(sum(hundredths)) + count(hundredths)) // (2 * count(hundredths))) / 100
           AS avg_temperature,
       min(observation_timestamp) AS first_observation,
       max(observation_timestamp) AS last_observation
FROM (SELECT *, CAST(round(temperature * 100) AS HUGEINT) AS hundredths FROM latest_deliveries)
WHERE temperature IS NOT NULL
GROUP BY 1, 2
