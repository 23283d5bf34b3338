-- uses: cell_readings
WITH station_days AS (
    SELECT observation_date, cell_lat, cell_lon, count(*) AS readings,
           sign(sum(hundredths)) * ((2 * abs(sum(hundredths)) + count(*)) // (2 * count(*))) AS mean
    FROM cell_readings
    GROUP BY observation_date, cell_lat, cell_lon, station_id
)
SELECT observation_date, cell_lat, cell_lon,
       count(*) AS station_count,
       CAST(sum(readings) AS BIGINT) AS readings,
       sign(sum(mean)) * ((2 * abs(sum(mean)) + count(*)) // (2 * count(*))) / 100
           AS avg_temperature
FROM station_days
GROUP BY 1, 2, 3
