WITH sellers AS (
    SELECT seller_id, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM fact_sales
    GROUP BY seller_id
)
SELECT *, row_number() OVER best_first AS revenue_rank,
       (sum(revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share,
       5 * (cumulative_revenue - revenue) < 4 * sum(revenue) OVER () AS is_core
FROM sellers
WINDOW best_first AS (ORDER BY revenue DESC, seller_id)
