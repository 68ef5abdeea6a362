SELECT date_trunc('month', purchased_at)::DATE AS month, payment_type, count(*) AS payments,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS amount,
       avg(payment_installments) AS avg_installments,
       payments / sum(payments) OVER (PARTITION BY month) AS payment_share
FROM raw_order_payments
JOIN order_milestones USING (order_id)
WHERE purchased_at IS NOT NULL AND payment_type IS NOT NULL
GROUP BY month, payment_type
