WITH paid AS (
    SELECT * FROM stg_payments
    WHERE payment_type IS NOT NULL AND order_id IN (SELECT order_id FROM fact_sales)
)
SELECT payment_type, count(*) AS total_orders,
       sum(total_payment)::DECIMAL(20, 2) AS total_payment_value,
       avg(max_installments)::DECIMAL(30, 11)::DECIMAL(20, 1) AS avg_installments,
       (100 * count(*) / (SELECT count(*) FROM paid))::DECIMAL(30, 11)::DECIMAL(20, 1) AS pct_orders
FROM paid
GROUP BY payment_type
