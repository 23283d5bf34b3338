-- uses: quarantine_failed_batches
WITH winners AS (
    SELECT * EXCLUDE (load_seq, pos, requested_id, received_at)
    FROM observation_batches
    WHERE load_seq IN (SELECT load_seq FROM quarantine_failed_batches WHERE accepted)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observation_timestamp ORDER BY load_seq DESC, pos DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM weather_observations ANTI JOIN winners USING (station_id, observation_timestamp)
