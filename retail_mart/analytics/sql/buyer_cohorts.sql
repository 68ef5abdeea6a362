WITH sales AS (
    SELECT *, date_trunc('month', min(time_id) OVER (PARTITION BY buyer_id))::DATE AS cohort
    FROM fact_sales
    JOIN account_buyers USING (customer_id)
), sizes AS (
    SELECT cohort, count(DISTINCT buyer_id) AS cohort_size FROM sales GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, time_id)::INT AS months_since,
       count(DISTINCT buyer_id) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM sales
JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
