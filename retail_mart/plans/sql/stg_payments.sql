SELECT order_id, string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS payment_type,
       sum(payment_value)::DECIMAL(20, 2) AS total_payment,
       max(payment_installments) AS max_installments
FROM raw_order_payments
GROUP BY order_id
