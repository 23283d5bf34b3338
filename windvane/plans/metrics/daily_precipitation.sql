-- uses: utc_readings
WITH counted AS (
    SELECT station_id, CAST(utc AS DATE) AS observation_date,
           CAST(round(precipitation_last_hour * 100) AS HUGEINT) AS amount
    FROM utc_readings
    WHERE precipitation_last_hour >= 0
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date_trunc('hour', utc) ORDER BY utc DESC
    ) = 1
)
SELECT station_id, observation_date,
       CAST(count(*) AS INTEGER) AS hours_reported,
       CAST(count(*) FILTER (amount > 0) AS INTEGER) AS wet_hours,
       sum(amount) / 100 AS precipitation,
       sum(sum(amount)) OVER (
           PARTITION BY station_id, date_trunc('month', observation_date) ORDER BY observation_date
       ) / 100 AS month_to_date
FROM counted
GROUP BY station_id, observation_date
