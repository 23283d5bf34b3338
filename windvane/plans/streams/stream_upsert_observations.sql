-- uses: latest_deliveries
SELECT * FROM latest_deliveries SEMI JOIN stations USING (station_id)
