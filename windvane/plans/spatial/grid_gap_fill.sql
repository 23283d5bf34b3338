-- uses: cell_readings
WITH steps (north, east) AS (
    VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)
), map_0 AS (
    SELECT observation_date, cell_lat, cell_lon,
           sign(sum(hundredths)) * ((2 * abs(sum(hundredths)) + count(*)) // (2 * count(*)))
               AS mean,
           0 AS fill_round
    FROM cell_readings
    GROUP BY 1, 2, 3
), map_1 AS (
    SELECT * FROM map_0
    UNION ALL
    SELECT * FROM (
        SELECT observation_date, cell_lat + north AS cell_lat,
               (cell_lon + east + 540) % 360 - 180 AS cell_lon,
               sign(sum(mean)) * ((2 * abs(sum(mean)) + count(*)) // (2 * count(*))), 1
        FROM map_0
        JOIN steps ON cell_lat + north BETWEEN -90 AND 89
        GROUP BY 1, 2, 3
    ) ANTI JOIN map_0 USING (observation_date, cell_lat, cell_lon)
), map_2 AS (
    SELECT * FROM map_1
    UNION ALL
    SELECT * FROM (
        SELECT observation_date, cell_lat + north AS cell_lat,
               (cell_lon + east + 540) % 360 - 180 AS cell_lon,
               sign(sum(mean)) * ((2 * abs(sum(mean)) + count(*)) // (2 * count(*))), 2
        FROM map_1
        JOIN steps ON cell_lat + north BETWEEN -90 AND 89
        GROUP BY 1, 2, 3
    ) ANTI JOIN map_1 USING (observation_date, cell_lat, cell_lon)
), map_3 AS (
    SELECT * FROM map_2
    UNION ALL
    SELECT * FROM (
        SELECT observation_date, cell_lat + north AS cell_lat,
               (cell_lon + east + 540) % 360 - 180 AS cell_lon,
               sign(sum(mean)) * ((2 * abs(sum(mean)) + count(*)) // (2 * count(*))), 3
        FROM map_2
        JOIN steps ON cell_lat + north BETWEEN -90 AND 89
        GROUP BY 1, 2, 3
    ) ANTI JOIN map_2 USING (observation_date, cell_lat, cell_lon)
)
SELECT observation_date, cell_lat, cell_lon, mean / 100 AS temperature, fill_round FROM map_3
