-- uses: latest_deliveries, latest_observation
SELECT station_id, observation_timestamp AS latest_observation, temperature, wind_speed,
       observation_timestamp IS DISTINCT FROM marks.latest_observation AS advanced
FROM (SELECT * FROM latest_deliveries UNION ALL BY NAME SELECT * FROM weather_observations)
LEFT JOIN latest_observation AS marks USING (station_id)
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY observation_timestamp DESC, load_seq NULLS LAST
) = 1
