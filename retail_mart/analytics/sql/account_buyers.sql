SELECT customer_id, min(customer_unique_id) AS buyer_id
FROM raw_customers
GROUP BY customer_id
HAVING buyer_id IS NOT NULL
