-- uses: utc_readings
WITH zoned AS (
    SELECT utc_readings.*, coalesce(zones.name, 'UTC') AS zone_used
    FROM utc_readings
    LEFT JOIN stations USING (station_id)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = station_timezone
)
SELECT station_id,
       CAST(timezone(zone_used, observation_timestamp) AS DATE) AS local_date,
       zone_used,
       count(*) AS readings,
       min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       sign(sum(hundredths))
           * ((2 * abs(sum(hundredths)) + count(hundredths)) // (2 * count(hundredths))) / 100
           AS avg_temperature,
       max(wind_speed) AS max_wind_speed
FROM zoned
GROUP BY 1, 2, 3
