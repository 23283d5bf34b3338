-- uses: station_refresh, incremental_load
WITH last_week AS (
    SELECT station_id, CAST(round(temperature * 100) AS HUGEINT) AS hundredths
    FROM incremental_load
    WHERE observation_timestamp >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
        AND observation_timestamp < TIMESTAMPTZ '2024-03-11 00:00:00+00'
), means AS (
    SELECT station_id,
           sign(sum(hundredths))
               * ((2 * abs(sum(hundredths)) + count(hundredths)) // (2 * count(hundredths))) / 100
               AS avg_temperature
    FROM last_week
    GROUP BY station_id
), changes AS (
    SELECT station_id, abs(wind_speed - lag(wind_speed) OVER in_order) AS change
    FROM incremental_load
    WHERE wind_speed IS NOT NULL AND observation_timestamp >= TIMESTAMPTZ '2024-03-06 00:00:00+00'
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observation_timestamp)
)
SELECT station_id, avg_temperature, round(max(change), 2) AS max_wind_speed_change
FROM station_refresh
LEFT JOIN means USING (station_id)
LEFT JOIN changes USING (station_id)
GROUP BY station_id, avg_temperature
