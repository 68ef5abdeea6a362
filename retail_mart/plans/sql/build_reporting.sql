SELECT table_name, row_count, coalesce(orders, 0)::BIGINT AS order_total,
       amount::DECIMAL(20, 2) AS amount
FROM (
    SELECT 'agg_monthly_revenue', count(*), sum(total_orders), sum(revenue)
    FROM agg_monthly_revenue
    UNION ALL SELECT 'agg_category_performance', count(*), sum(total_orders), sum(revenue)
    FROM agg_category_performance
    UNION ALL SELECT 'agg_state_revenue', count(*), sum(total_orders), sum(total_revenue)
    FROM agg_state_revenue
    UNION ALL SELECT 'agg_seller_performance', count(*), sum(total_orders), sum(total_revenue)
    FROM agg_seller_performance
    UNION ALL SELECT 'agg_payment_analysis', count(*), sum(total_orders), sum(total_payment_value)
    FROM agg_payment_analysis
    UNION ALL SELECT 'agg_delivery_analysis', count(*), sum(total_orders), NULL
    FROM agg_delivery_analysis
) AS totals(table_name, row_count, orders, amount)
