UNPIVOT (
    SELECT (SELECT count(*) FROM raw_orders) AS orders,
           (SELECT count(*) FROM raw_order_items) AS order_items,
           (SELECT count(*) FROM raw_customers) AS customers,
           (SELECT count(*) FROM raw_products) AS products,
           (SELECT count(*) FROM raw_sellers) AS sellers,
           (SELECT count(*) FROM raw_order_reviews) AS reviews,
           (SELECT count(*) FROM raw_order_payments) AS payments,
           (SELECT count(*) FROM raw_category_translation) AS translation
) ON COLUMNS(*) INTO NAME tbl VALUE "rows"
