-- uses: utc_readings
WITH pressures AS (SELECT * FROM utc_readings WHERE barometric_pressure IS NOT NULL)
SELECT this.station_id, this.observation_timestamp, this.barometric_pressure,
       CASE WHEN earlier.utc >= this.utc - INTERVAL 4 HOUR
            THEN earlier.observation_timestamp END AS earlier_timestamp,
       CASE WHEN earlier_timestamp IS NOT NULL
            THEN round(this.barometric_pressure - earlier.barometric_pressure, 2)
            END AS pressure_change
FROM pressures AS this
ASOF LEFT JOIN pressures AS earlier
    ON earlier.station_id = this.station_id AND earlier.utc <= this.utc - INTERVAL 3 HOUR
