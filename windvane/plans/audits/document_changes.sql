-- uses: document_readings
-- The latest valid version of each reading in the documents, against the stored one.
SELECT fetched.station_id, fetched.observation_timestamp, document_id,
       CASE WHEN held.station_id IS NOT NULL THEN CAST(list_sum([
           fetched.temperature IS DISTINCT FROM held.temperature,
           fetched.dewpoint IS DISTINCT FROM held.dewpoint,
           fetched.wind_speed IS DISTINCT FROM held.wind_speed,
           fetched.barometric_pressure IS DISTINCT FROM held.barometric_pressure,
           fetched.relative_humidity IS DISTINCT FROM held.relative_humidity,
           fetched.precipitation_last_hour IS DISTINCT FROM held.precipitation_last_hour
       ]::INTEGER[]) AS INTEGER) END AS changed_measures
FROM document_readings AS fetched
LEFT JOIN weather_observations AS held
    ON held.station_id = fetched.station_id
    AND held.observation_timestamp = fetched.observation_timestamp
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY fetched.station_id, fetched.observation_timestamp
    ORDER BY document_id DESC, pos DESC
) = 1
