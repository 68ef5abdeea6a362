WITH lines AS (
    SELECT DISTINCT order_id, order_item_id, product_id, price
    FROM raw_order_items
    WHERE product_id IS NOT NULL AND price IS NOT NULL
), usual AS (
    SELECT product_id, median(price::DECIMAL(11, 3)) AS median_price
    FROM lines
    GROUP BY product_id
    HAVING count(*) >= 5 AND median_price > 0
)
SELECT lines.*, median_price, if(price > median_price, 'high', 'low') AS direction
FROM lines
JOIN usual USING (product_id)
WHERE price > 3 * median_price OR 3 * price < median_price
