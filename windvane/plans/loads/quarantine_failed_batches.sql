WITH checked AS (
    SELECT DISTINCT load_seq, pos,
           station_id IS NULL OR observation_timestamp IS NULL AS lacks_key,
           station_id IN (SELECT station_id FROM stations) AS is_known
    FROM observation_batches
)
SELECT load_seq,
       count(*) AS row_count,
       count(*) FILTER (lacks_key) AS null_key_rows,
       count(*) FILTER (NOT lacks_key AND NOT is_known) AS orphan_rows,
       null_key_rows = 0 AND orphan_rows = 0 AS accepted
FROM checked
GROUP BY load_seq
