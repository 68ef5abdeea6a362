WITH rebuilt AS (
    SELECT date_trunc('month', time_id)::TIMESTAMP AS month,
           count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
           sum(price)::DECIMAL(20, 2) AS revenue,
           sum(freight_value)::DECIMAL(20, 2) AS freight_revenue,
           sum(total_value)::DECIMAL(20, 2) AS gross_revenue,
           (avg(review_score) FILTER (review_score <> 0))::DECIMAL(30, 11)::DECIMAL(20, 2)
               AS avg_review_score,
           avg(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS avg_delivery_days,
           avg(100 * is_on_time::INT)::DECIMAL(30, 11)::DECIMAL(20, 1) AS on_time_pct
    FROM fact_after_updates
    GROUP BY ALL
)
SELECT n.*, o.revenue AS previous_revenue,
       CASE WHEN o.month IS NULL THEN 'new' WHEN o IS DISTINCT FROM n THEN 'restated' ELSE 'same'
       END AS change_type
FROM rebuilt n
LEFT JOIN agg_monthly_revenue o ON o.month = n.month
