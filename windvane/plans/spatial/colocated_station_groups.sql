-- uses: station_distances
WITH RECURSIVE links (a, b) AS MATERIALIZED (
    SELECT station_id, neighbour_id FROM station_distances WHERE distance_km <= 1
), reached (station_id, other) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT station_id, b FROM reached JOIN links ON a = other
)
SELECT station_id, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY station_id
