-- uses: flatten_stations
WITH answers AS (
    SELECT station_id, station_name, station_timezone, latitude, longitude, fetched_at,
           row_number() OVER (PARTITION BY station_id ORDER BY fetched_at, response_id) AS place,
           row_number() OVER (
               PARTITION BY station_id, station_name, station_timezone, latitude, longitude
               ORDER BY fetched_at, response_id
           ) AS place_among_equals
    FROM flatten_stations
    JOIN station_responses USING (response_id)
    WHERE fetch_class = 'ok'
)
SELECT station_id, CAST(row_number() OVER in_order AS INTEGER) AS version_number,
       station_name, station_timezone, latitude, longitude,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER in_order AS valid_to,
       count(*) AS response_count
FROM answers
GROUP BY station_id, station_name, station_timezone, latitude, longitude, place - place_among_equals
WINDOW in_order AS (PARTITION BY station_id ORDER BY min(place))
