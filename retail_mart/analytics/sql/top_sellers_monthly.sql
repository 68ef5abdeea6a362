WITH ranked AS (
    SELECT date_trunc('month', time_id)::DATE AS month, seller_id,
           (row_number() OVER (PARTITION BY month ORDER BY coalesce(sum(price), 0) DESC, seller_id))::INT
               AS revenue_rank,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
           count(DISTINCT order_id) AS total_orders, avg(is_on_time::INT) AS on_time_share
    FROM fact_sales
    GROUP BY month, seller_id
)
SELECT r.*, earlier.revenue_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.seller_id = r.seller_id AND earlier.month = r.month - INTERVAL 1 MONTH
WHERE r.revenue_rank <= 10
