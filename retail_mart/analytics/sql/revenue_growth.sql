WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(time_id)), max(time_id), INTERVAL 1 MONTH))::DATE
           AS month
    FROM fact_sales
), months AS (
    SELECT month, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar
    LEFT JOIN fact_sales ON date_trunc('month', time_id) = month
    GROUP BY month
)
SELECT month, revenue, (sum(revenue) OVER past)::DECIMAL(20, 2) AS cumulative_revenue,
       (revenue - lag(revenue) OVER past) / nullif(lag(revenue) OVER past, 0) AS monthly_growth,
       (revenue - lag(revenue, 12) OVER past) / nullif(lag(revenue, 12) OVER past, 0) AS yearly_growth
FROM months
WINDOW past AS (ORDER BY month)
