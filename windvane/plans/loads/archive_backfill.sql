-- uses: document_changes
WITH winners AS (SELECT * FROM document_changes SEMI JOIN stations USING (station_id))
SELECT CAST(make_timestamp(epoch_us(observation_timestamp)) AS DATE) AS observation_date,
       count(document_id) FILTER (changed_measures IS NULL) AS inserted_rows,
       count(*) FILTER (changed_measures > 0) AS updated_rows,
       count(*) FILTER (changed_measures = 0) AS unchanged_rows,
       count(*) AS rows_after
FROM weather_observations
FULL JOIN winners USING (station_id, observation_timestamp)
GROUP BY 1
