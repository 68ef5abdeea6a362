WITH marked AS (
    SELECT *, row_number() OVER turns = 1
              OR order_status IS DISTINCT FROM lag(order_status) OVER turns AS opens
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
    WINDOW turns AS (PARTITION BY order_id ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY order_id ORDER BY changed_at, update_id))::INT AS version
    FROM marked
)
SELECT order_id, version, order_status, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS updates
FROM numbered
GROUP BY order_id, version, order_status
