SELECT DISTINCT purchased_at::DATE AS time_id, year(time_id)::INT AS year,
       quarter(time_id)::INT AS quarter, month(time_id)::INT AS month,
       weekofyear(time_id)::INT AS week, dayofweek(time_id)::INT AS day_of_week
FROM stg_orders
