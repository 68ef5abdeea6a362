WITH checks(check_name, value, passed) AS (
    SELECT 'fact_sales_count', count(*), count(*) > 90000 FROM fact_sales
    UNION ALL
    SELECT 'null_order_id', count(*) - count(order_id), count(*) = count(order_id) FROM fact_sales
    UNION ALL
    SELECT 'max_monthly_revenue', round(max(revenue))::BIGINT, max(revenue) > 0
    FROM agg_monthly_revenue
)
SELECT check_name, value, if(passed, 'PASS', 'FAIL') AS status FROM checks
