SELECT date_trunc('month', purchased_at)::DATE AS month, count(*) AS placed,
       count(approved_at) AS approved, count(shipped_at) AS shipped, count(delivered_at) AS delivered,
       count(*) FILTER (is_canceled) AS canceled,
       avg(epoch_us(approved_at) - epoch_us(purchased_at)) / 3600e6 AS hours_to_approve,
       avg(epoch_us(shipped_at) - epoch_us(approved_at)) / 3600e6 AS hours_to_ship,
       avg(epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6 AS hours_in_transit
FROM order_milestones
WHERE purchased_at IS NOT NULL
GROUP BY month
