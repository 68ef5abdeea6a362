WITH live AS (
    SELECT purchased_at::DATE AS bought, delivered_at::DATE AS delivered, promised_at::DATE AS promised
    FROM order_milestones
    WHERE purchased_at IS NOT NULL AND NOT is_canceled
), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM live
)
SELECT day, count(bought) AS open_orders, count(*) FILTER (promised <= day) AS overdue_orders
FROM calendar
LEFT JOIN live ON bought <= day AND coalesce(delivered, DATE '9999-12-31') > day
GROUP BY day
