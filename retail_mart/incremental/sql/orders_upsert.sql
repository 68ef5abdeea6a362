WITH winners AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at), update_id, changed_at
    FROM order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM raw_orders ANTI JOIN winners USING (order_id)
