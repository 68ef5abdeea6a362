WITH sold AS (
    SELECT category_en AS category, product_id, count(*) AS units,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue, count(DISTINCT seller_id) AS sellers
    FROM fact_sales
    GROUP BY ALL
)
SELECT category, product_id,
       (row_number() OVER (PARTITION BY category ORDER BY units DESC, revenue DESC, product_id))::INT
           AS product_rank,
       units, revenue, sellers, units / sum(units) OVER (PARTITION BY category) AS unit_share
FROM sold
QUALIFY product_rank <= 5
