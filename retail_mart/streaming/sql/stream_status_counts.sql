SELECT date_trunc('hour', changed_at) AS window_start, order_status,
       count(DISTINCT update_id) FILTER (received_at <= changed_at + INTERVAL 24 HOURS) AS timely_updates,
       count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_updates
FROM order_updates
GROUP BY ALL
