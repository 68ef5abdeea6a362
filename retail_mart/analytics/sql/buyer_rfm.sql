WITH buyers AS (
    SELECT buyer_id, (max(max(time_id)) OVER () - max(time_id))::INT AS recency_days,
           count(DISTINCT order_id) AS total_orders, coalesce(sum(price), 0)::DECIMAL(20, 2) AS spend
    FROM fact_sales
    JOIN account_buyers USING (customer_id)
    GROUP BY buyer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
