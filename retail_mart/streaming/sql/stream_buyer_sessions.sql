WITH purchases AS (
    SELECT DISTINCT buyer_id, order_id, order_purchase_timestamp AS bought
    FROM raw_orders
    JOIN account_buyers USING (customer_id)
    WHERE order_id IS NOT NULL AND bought IS NOT NULL
), marked AS (
    SELECT *, bought > lag(bought) OVER (PARTITION BY buyer_id ORDER BY bought) + INTERVAL 30 MINUTES
              AS after_gap
    FROM purchases
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY buyer_id ORDER BY bought) AS visit
    FROM marked
)
SELECT buyer_id, min(bought) AS session_start, max(bought) AS session_end, count(*) AS purchases
FROM numbered
GROUP BY buyer_id, visit
