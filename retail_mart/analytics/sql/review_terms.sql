WITH written AS (
    SELECT DISTINCT review_id, review_score, review_comment_message AS message
    FROM raw_order_reviews
    WHERE review_score BETWEEN 1 AND 5
), used AS (
    SELECT review_score,
           unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(message)), '\p{L}+'))) AS term
    FROM written
)
SELECT term, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews,
       avg(review_score) AS avg_score
FROM used
WHERE length(term) >= 3
GROUP BY term
HAVING reviews >= 5
