-- uses: utc_readings
-- One row per stored value.
UNPIVOT utc_readings
ON temperature, dewpoint, wind_speed,
   barometric_pressure, relative_humidity, precipitation_last_hour
INTO NAME measure VALUE value
