-- uses: quarantine_failed_batches
SELECT station_id, observation_timestamp,
       temperature, dewpoint, wind_speed,
       barometric_pressure, relative_humidity, precipitation_last_hour,
       load_seq, pos
FROM observation_batches
WHERE load_seq IN (SELECT load_seq FROM quarantine_failed_batches WHERE accepted)
QUALIFY row_number() OVER (
    PARTITION BY station_id, observation_timestamp ORDER BY load_seq DESC, pos DESC
) = 1
