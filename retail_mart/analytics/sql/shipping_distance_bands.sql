WITH shipped AS (
    SELECT freight_value, delivery_days, is_on_time,
           2 * 6371 * asin(sqrt(
               sin(radians(c.lat - s.lat) / 2) ** 2
               + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
           )) AS km
    FROM fact_sales
    LEFT JOIN customer_positions c USING (customer_id)
    LEFT JOIN seller_positions s USING (seller_id)
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS total_items, avg(km) AS avg_km,
       avg(freight_value) AS avg_freight, avg(delivery_days) AS avg_delivery_days,
       avg(is_on_time::INT) AS on_time_share
FROM shipped
GROUP BY band_km
