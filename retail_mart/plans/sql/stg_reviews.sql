SELECT review_id, order_id, review_score, review_creation_date AS reviewed_at
FROM raw_order_reviews
WHERE review_score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY reviewed_at DESC NULLS FIRST, review_id NULLS LAST, review_score
) = 1
