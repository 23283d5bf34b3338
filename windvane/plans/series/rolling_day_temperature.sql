-- uses: utc_readings
WITH windows AS (
    SELECT station_id, observation_timestamp,
           count(*) OVER last_day AS readings,
           min(temperature) OVER last_day AS min_temperature,
           max(temperature) OVER last_day AS max_temperature,
           sum(hundredths) OVER last_day AS total
    FROM utc_readings
    WHERE temperature IS NOT NULL
    WINDOW last_day AS (
        PARTITION BY station_id ORDER BY epoch_us(utc)
        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    )
)
SELECT * EXCLUDE (total),
       sign(total) * ((2 * abs(total) + readings) // (2 * readings)) / 100 AS avg_temperature
FROM windows
