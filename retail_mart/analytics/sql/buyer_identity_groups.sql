WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), reach(person, other) AS (
    SELECT person, person FROM links WHERE person IS NOT NULL
    UNION
    SELECT reach.person, b.person
    FROM reach
    JOIN links a ON a.person = reach.other
    JOIN links b ON b.customer_id = a.customer_id
), circles AS (
    SELECT reach.person, min(customer_id) AS first_account,
           count(DISTINCT customer_id) AS members, count(DISTINCT other) AS persons
    FROM reach
    JOIN links ON links.person = reach.other
    GROUP BY reach.person
)
SELECT customer_id, coalesce(min(first_account), customer_id) AS group_id,
       coalesce(max(members), 1) AS accounts, coalesce(max(persons), 0) AS person_ids
FROM links
LEFT JOIN circles USING (person)
GROUP BY customer_id
