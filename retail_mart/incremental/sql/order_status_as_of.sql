WITH span AS (
    SELECT min(valid_from)::DATE AS first_day, max(valid_from)::DATE AS last_day
    FROM order_status_history
), grid AS (
    SELECT moment::DATE AS day, order_status
    FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS moment FROM span),
         (SELECT DISTINCT order_status FROM order_status_history)
)
SELECT day, grid.order_status, count(order_id) AS orders
FROM grid
LEFT JOIN order_status_history AS periods
    ON grid.order_status IS NOT DISTINCT FROM periods.order_status
    AND valid_from::DATE <= day AND coalesce(valid_to::DATE > day, true)
GROUP BY day, grid.order_status
