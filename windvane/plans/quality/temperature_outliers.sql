-- uses: utc_readings
WITH temperatures AS (
    SELECT *, date_trunc('week', utc) AS monday FROM utc_readings WHERE temperature IS NOT NULL
), weeks AS (
    SELECT station_id, monday, list(hundredths ORDER BY hundredths) AS sorted,
           (count(*) + 1) // 2 AS middle
    FROM temperatures
    GROUP BY station_id, monday
    HAVING count(*) >= 12
), medians AS (
    SELECT *, sorted[middle] AS centre FROM weeks
), spreads AS (
    SELECT station_id, monday, centre,
           list_sort([abs(x - centre) FOR x IN sorted])[middle] AS spread
    FROM medians
)
SELECT station_id, observation_timestamp, temperature,
       centre / 100 AS week_median, spread / 100 AS week_spread
FROM temperatures
JOIN spreads USING (station_id, monday)
WHERE spread > 0 AND abs(hundredths - centre) > 6 * spread
