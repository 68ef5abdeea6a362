WITH ranked AS (
    SELECT year(time_id)::INT AS year, category_en AS category,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
           (row_number() OVER (PARTITION BY year ORDER BY revenue DESC, category))::INT AS revenue_rank
    FROM fact_sales
    GROUP BY year, category
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS share,
       sum(revenue) OVER (PARTITION BY year ORDER BY revenue_rank)
           / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS cumulative_share,
       (SELECT revenue_rank FROM ranked WHERE year = r.year - 1 AND category = r.category)
           AS previous_rank
FROM ranked r
