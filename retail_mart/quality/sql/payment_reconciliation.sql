WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(20, 2) AS billed
    FROM (SELECT DISTINCT * FROM raw_order_items)
    GROUP BY order_id
), receipts AS (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid
    FROM raw_order_payments
    GROUP BY order_id
)
SELECT order_id, billed, paid,
       (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN billed IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid'
       END AS finding
FROM bills
FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
