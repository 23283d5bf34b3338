-- uses: flatten_stations
WITH RECURSIVE links (a, b) AS (
    SELECT DISTINCT unnest([requested_id, station_id]), unnest([station_id, requested_id])
    FROM flatten_stations
    WHERE fetch_class = 'ok'
), reached (alias_id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT alias_id, b FROM reached JOIN links ON a = other
)
SELECT alias_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY alias_id
