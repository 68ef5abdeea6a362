SELECT ceil(weight_g * 0.001)::BIGINT AS weight_band_kg, seller_state = customer_state AS same_state,
       count(*) AS total_items, sum(freight_value)::DECIMAL(20, 2) AS freight,
       sum(freight_value) / sum(weight_g) * 1000 AS freight_per_kg,
       sum(freight_value) / nullif(sum(price), 0) AS freight_to_price
FROM fact_sales
JOIN dim_product USING (product_id)
WHERE weight_g > 0 AND total_value IS NOT NULL
GROUP BY ALL
