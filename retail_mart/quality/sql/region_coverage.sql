WITH states AS (
    SELECT state FROM dim_region
    UNION SELECT state FROM dim_customer
    UNION SELECT state FROM dim_seller
)
SELECT s.state, region, country,
       (SELECT count(*) FROM dim_customer WHERE state IS NOT DISTINCT FROM s.state) AS customers,
       (SELECT count(*) FROM dim_seller WHERE state IS NOT DISTINCT FROM s.state) AS sellers
FROM states s
LEFT JOIN dim_region r ON r.state = s.state
