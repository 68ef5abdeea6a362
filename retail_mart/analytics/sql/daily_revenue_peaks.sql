WITH calendar AS (
    SELECT unnest(generate_series(min(time_id), max(time_id), INTERVAL 1 DAY))::DATE AS time_id
    FROM fact_sales
), days AS (
    SELECT time_id, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar
    LEFT JOIN fact_sales USING (time_id)
    GROUP BY time_id
), compared AS (
    SELECT *, (SELECT sum(revenue) FROM days WHERE time_id BETWEEN d.time_id - 28 AND d.time_id - 1
               HAVING count(*) = 28) AS four_weeks
    FROM days d
)
SELECT time_id, total_orders, revenue, four_weeks / 28 AS baseline,
       coalesce(four_weeks > 0 AND revenue * 14 > four_weeks, false) AS is_peak
FROM compared
