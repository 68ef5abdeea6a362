-- All amounts in whole cents.
WITH weighed AS (
    SELECT *, (total_payment * 100)::HUGEINT AS paid,
           if(max(total_value) OVER (PARTITION BY order_id) > 0,
              (greatest(total_value, 0) * 100)::HUGEINT, 1) AS weight
    FROM fact_sales
    WHERE total_payment IS NOT NULL
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
           sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far,
           sign(paid) * ((2 * abs(paid) * so_far + whole) // (2 * whole)) AS cents
    FROM weighed
)
SELECT order_id, order_item_id, seller_id, category_en,
       ((cents - lag(cents, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))::BIGINT * 0.01)
           ::DECIMAL(20, 2) AS allocated_payment
FROM running
