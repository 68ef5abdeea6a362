WITH distances AS (
    SELECT c.lat, c.lng, seller_id,
           2 * 6371 * asin(sqrt(
               sin(radians(c.lat - s.lat) / 2) ** 2
               + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
           )) AS km
    FROM (SELECT DISTINCT lat, lng FROM customer_positions) c
    LEFT JOIN seller_positions s ON true
), nearest AS (
    SELECT lat, lng, first(seller_id ORDER BY km, seller_id) AS seller_id, min(km) AS distance_km,
           count(*) FILTER (km <= 50) AS sellers_within_50km
    FROM distances
    GROUP BY lat, lng
)
SELECT customer_id, seller_id, distance_km, sellers_within_50km
FROM customer_positions
JOIN nearest USING (lat, lng)
