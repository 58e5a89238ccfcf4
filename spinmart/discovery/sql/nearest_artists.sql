-- Each located artist's three nearest within 50 km, which is less than half a degree of latitude.
WITH places AS (
    SELECT artist_id, radians(latitude) AS lat, radians(longitude) AS lon FROM ${artist_positions}
), pairs AS (
    SELECT one.artist_id, other.artist_id AS neighbour_id,
           sin((other.lat - one.lat) / 2) ** 2
           + cos(one.lat) * cos(other.lat) * sin((other.lon - one.lon) / 2) ** 2 AS haversine,
           round(2 * 6371000 * asin(sqrt(least(haversine, 1))))::INTEGER AS distance_m
    FROM places AS one JOIN places AS other ON other.lat BETWEEN one.lat - radians(0.5) AND one.lat + radians(0.5)
    WHERE one.artist_id <> other.artist_id
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY distance_m, neighbour_id))::INTEGER AS neighbour_rank,
       neighbour_id, distance_m
FROM pairs
WHERE distance_m <= 50000
QUALIFY neighbour_rank <= 3
