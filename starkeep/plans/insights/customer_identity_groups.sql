WITH RECURSIVE held AS (
    SELECT *
    FROM (SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM dim_customers)
    WHERE address <> ''
    QUALIFY count(*) OVER (PARTITION BY address) <= 10
),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach
    JOIN held mine ON mine.customer_id = reach.other_id
    JOIN held theirs ON theirs.address = mine.address
)
SELECT customer_id, min(other_id) AS master_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
