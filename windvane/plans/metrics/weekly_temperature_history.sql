-- uses: utc_readings
WITH weeks AS (
    SELECT station_id,
           CAST(date_trunc('week', utc) AS DATE) AS week_start,
           count(*) AS readings,
           sign(sum(hundredths))
               * ((2 * abs(sum(hundredths)) + count(hundredths)) // (2 * count(hundredths))) / 100
               AS avg_temperature,
           min(observation_timestamp) AS first_observation,
           max(observation_timestamp) AS last_observation
    FROM utc_readings
    WHERE temperature IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.*, round(this.avg_temperature - earlier.avg_temperature, 2) AS change_from_previous
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.station_id = this.station_id AND earlier.week_start = this.week_start - 7
