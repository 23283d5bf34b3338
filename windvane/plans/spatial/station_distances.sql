-- Every pair of located stations at most 50 km apart, by brute force.
WITH located AS (
    SELECT * FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT here.station_id, there.station_id AS neighbour_id,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(there.latitude - here.latitude) / 2), 2)
           + cos(radians(here.latitude)) * cos(radians(there.latitude))
               * pow(sin(radians(there.longitude - here.longitude) / 2), 2)
       ))) AS distance_km
FROM located AS here
JOIN located AS there ON there.latitude BETWEEN here.latitude - 0.5 AND here.latitude + 0.5
WHERE here.station_id <> there.station_id AND distance_km <= 50
