-- uses: rechecked_batches
SELECT *
FROM observation_batches
WHERE load_seq IN (SELECT load_seq FROM rechecked_batches WHERE reason IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY station_id, observation_timestamp ORDER BY load_seq DESC, pos DESC
) = 1
