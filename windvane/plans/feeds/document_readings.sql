-- Every feature of the parsed documents in the stored form, and whether it is valid.
WITH elements AS (
    SELECT document_id,
           CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS pos,
           unnest(features).properties AS p
    FROM observation_documents
), given AS (
    SELECT document_id, pos, p.station AS station_url, p.timestamp AS timestamp_text,
           [p.temperature.value,
            p.dewpoint.value,
            p.windSpeed.value,
            p.barometricPressure.value,
            p.relativeHumidity.value,
            p.precipitationLastHour.value] AS numbers,
           [CASE WHEN isfinite(x) THEN x END FOR x IN numbers] AS finite
    FROM elements
)
SELECT document_id, pos,
       string_split(nullif(station_url, ''), '/')[-1] AS station_id,
       CASE WHEN timestamp_text NOT LIKE '0000%' AND regexp_full_match(timestamp_text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS observation_timestamp,
       CAST(printf('%.2f', finite[1]) AS DOUBLE) AS temperature,
       CAST(printf('%.2f', finite[2]) AS DOUBLE) AS dewpoint,
       CAST(printf('%.2f', finite[3]) AS DOUBLE) AS wind_speed,
       CAST(printf('%.2f', finite[4]) AS DOUBLE) AS barometric_pressure,
       CAST(printf('%.2f', finite[5]) AS DOUBLE) AS relative_humidity,
       CAST(printf('%.2f', finite[6]) AS DOUBLE) AS precipitation_last_hour,
       station_id IS NOT NULL AND observation_timestamp IS NOT NULL
           AND list_count(numbers) = list_count(finite) AS is_valid
FROM given
