SELECT order_id, order_item_id,
       CASE WHEN o.time_id IS NULL THEN 'insert' WHEN n.time_id IS NULL THEN 'delete' ELSE 'update'
       END AS change_type,
       o.time_id AS old_time_id, n.time_id AS new_time_id,
       o.delivery_days AS old_delivery_days, n.delivery_days AS new_delivery_days,
       coalesce(n.price, o.price) AS price
FROM fact_sales o
FULL JOIN fact_after_updates n USING (order_id, order_item_id)
WHERE (o.customer_id, o.customer_state, o.purchased_at, o.delivery_days, o.is_on_time)
      IS DISTINCT FROM
      (n.customer_id, n.customer_state, n.purchased_at, n.delivery_days, n.is_on_time)
