-- uses: upsert_stations
-- Why each batch fails once all station documents are merged; null if it passes.
SELECT load_seq,
       CASE WHEN bool_or(station_id IS NULL OR observation_timestamp IS NULL) THEN 'null_key'
            WHEN bool_or(station_id NOT IN (SELECT station_id FROM upsert_stations))
                THEN 'unknown_station' END AS reason
FROM observation_batches
GROUP BY load_seq
