-- uses: station_distances
SELECT station_id,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id)
           AS INTEGER) AS neighbour_rank,
       neighbour_id, distance_km
FROM station_distances
QUALIFY neighbour_rank <= 5
