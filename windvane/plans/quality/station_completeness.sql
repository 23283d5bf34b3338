-- uses: utc_readings
WITH calendar AS (
    SELECT station_id, DATE '2024-03-04' + unnest([0, 1, 2, 3, 4, 5, 6]) AS observation_date
    FROM stations
)
SELECT calendar.station_id, observation_date,
       count(utc) AS readings,
       CAST(count(DISTINCT hour(utc)) AS INTEGER) AS hours_covered,
       count(temperature) AS temperature_readings,
       count(wind_speed) AS wind_readings,
       count(utc) - count(coalesce(
           temperature, dewpoint, wind_speed,
           barometric_pressure, relative_humidity, precipitation_last_hour
       )) AS empty_readings
FROM calendar
LEFT JOIN utc_readings
    ON utc_readings.station_id = calendar.station_id AND CAST(utc AS DATE) = observation_date
GROUP BY 1, 2
