-- uses: measure_values
WITH categories (category, measure, direction) AS (
    VALUES ('warmest', 'temperature', -1), ('coldest', 'temperature', 1),
           ('windiest', 'wind_speed', -1)
), extremes AS (
    SELECT CAST(utc AS DATE) AS observation_date, *
    FROM measure_values
    JOIN categories USING (measure)
    QUALIFY row_number() OVER (
        PARTITION BY observation_date, category, station_id ORDER BY value * direction, utc
    ) = 1
)
SELECT observation_date, category,
       CAST(row_number() OVER (
           PARTITION BY observation_date, category ORDER BY value * direction, station_id
       ) AS INTEGER) AS place,
       station_id, station_name, value AS extreme_value, observation_timestamp AS observed_at
FROM extremes
LEFT JOIN stations USING (station_id)
QUALIFY place <= 10
