WITH sales AS (
    SELECT DISTINCT seller_id, order_id, purchased_at, delivered_at, promised_at
    FROM raw_order_items
    JOIN order_milestones USING (order_id)
    WHERE seller_id IS NOT NULL AND purchased_at IS NOT NULL
)
SELECT s.seller_id, s.order_id, s.purchased_at, count(other.order_id) AS prior_deliveries,
       count(*) FILTER (other.delivered_at > other.promised_at) AS prior_late,
       prior_late / nullif(prior_deliveries, 0) AS late_share
FROM sales s
LEFT JOIN sales other
    ON other.seller_id = s.seller_id AND other.order_id <> s.order_id
    AND other.delivered_at >= s.purchased_at - INTERVAL 90 DAYS
    AND other.delivered_at < s.purchased_at
GROUP BY s.seller_id, s.order_id, s.purchased_at
