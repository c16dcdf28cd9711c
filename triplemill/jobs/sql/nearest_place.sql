-- uses: positions
WITH distances AS (
    SELECT a.place, b.place AS other, 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS km
    FROM positions a JOIN positions b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
    WHERE a.place <> b.place
), tied AS (
    SELECT * FROM distances WHERE km <= 50 QUALIFY km <= min(km) OVER (PARTITION BY place) + 0.000001
)
SELECT place, min(other) AS neighbour, arg_min(km, other) AS distance_km
FROM positions LEFT JOIN tied USING (place) GROUP BY place
