-- uses: upsert_stations, rechecked_winners
-- Every given row must survive, and the tables must end as if nothing had broken off.
WITH counts AS (
    SELECT station_id,
           count(given.station_id) AS rows_before,
           count(given.station_id) FILTER (
               load_seq IS NOT NULL AND [
                   given.temperature, given.dewpoint, given.wind_speed, given.barometric_pressure,
                   given.relative_humidity, given.precipitation_last_hour
               ] IS DISTINCT FROM [
                   won.temperature, won.dewpoint, won.wind_speed, won.barometric_pressure,
                   won.relative_humidity, won.precipitation_last_hour
               ]
           ) AS rows_changed,
           count(*) AS rows_after
    FROM weather_observations AS given
    FULL JOIN rechecked_winners AS won USING (station_id, observation_timestamp)
    GROUP BY ALL
)
SELECT station_id, station_name,
       CASE WHEN change_kind <> 'inserted' THEN true END AS station_survived,
       coalesce(counts.rows_before, 0) AS rows_before,
       coalesce(counts.rows_before, 0) AS rows_survived,
       coalesce(rows_changed, 0) AS rows_changed,
       coalesce(rows_after, 0) AS rows_after
FROM upsert_stations
LEFT JOIN counts USING (station_id)
