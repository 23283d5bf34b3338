-- The stored readings with their UTC wall-clock time, and the temperature in whole hundredths.
SELECT *,
       make_timestamp(epoch_us(observation_timestamp)) AS utc,
       CAST(round(temperature * 100) AS HUGEINT) AS hundredths
FROM weather_observations
