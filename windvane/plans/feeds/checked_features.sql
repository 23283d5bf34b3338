-- uses: raw_features
-- Every landed feature in the stored form, with the reason why it is invalid, if it is.
SELECT response_id, pos, requested_id,
       string_split(nullif(station_url, ''), '/')[-1] AS station_id,
       CASE WHEN timestamp_text NOT LIKE '0000%' AND regexp_full_match(timestamp_text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS observation_timestamp,
       CAST(printf('%.2f', temperature) AS DOUBLE) AS temperature,
       CAST(printf('%.2f', dewpoint) AS DOUBLE) AS dewpoint,
       CAST(printf('%.2f', wind_speed) AS DOUBLE) AS wind_speed,
       CAST(printf('%.2f', barometric_pressure) AS DOUBLE) AS barometric_pressure,
       CAST(printf('%.2f', relative_humidity) AS DOUBLE) AS relative_humidity,
       CAST(printf('%.2f', precipitation_last_hour) AS DOUBLE) AS precipitation_last_hour,
       CASE WHEN station_id IS NULL THEN 'no_station'
            WHEN NOT timestamp_given THEN 'no_timestamp'
            WHEN observation_timestamp IS NULL THEN 'bad_timestamp'
            WHEN bad_measure THEN 'bad_measure' END AS reason
FROM raw_features
