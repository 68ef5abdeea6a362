WITH shipments AS (
    SELECT seller_id, order_id, min(shipping_limit_date) AS deadline
    FROM raw_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, count(*) AS shipments, count(*) FILTER (shipped_at > deadline) AS missed,
       avg((epoch_us(shipped_at) - epoch_us(deadline)) / 3600e6) FILTER (shipped_at > deadline)
           AS avg_hours_over,
       count(*) FILTER (shipped_at > deadline AND delivered_at > promised_at) AS missed_and_late
FROM shipments
JOIN order_milestones USING (order_id)
WHERE deadline IS NOT NULL AND shipped_at IS NOT NULL
GROUP BY seller_id
