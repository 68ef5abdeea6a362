WITH spellings AS (
    SELECT state, city, count(*) AS customers,
           trim(regexp_replace(strip_accents(city), '[^\p{L}\p{Nd}]+', ' ', 'g'), ' ') AS match_key
    FROM dim_customer
    WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY state, city
)
SELECT *, first_value(city) OVER (
    PARTITION BY state, match_key ORDER BY customers DESC, city
) AS preferred_city
FROM spellings
