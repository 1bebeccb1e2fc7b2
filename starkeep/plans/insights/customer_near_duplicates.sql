-- DuckDB's levenshtein counts bytes, so it only narrows the pairs down; slices count code points.
WITH customers AS (
    SELECT customer_id, lower(trim(full_name, ' ')) AS name, lower(trim(city, ' ')) AS city
    FROM dim_customers
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
),
pairs AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id AS other_customer_id, a.city,
        a.name AS mine, b.name AS theirs
    FROM customers a
    JOIN customers b ON a.city = b.city AND a.customer_id < b.customer_id
    WHERE a.city <> '' AND a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 4
)
SELECT customer_id, other_customer_id, city, (mine <> theirs)::INTEGER AS name_distance
FROM pairs
WHERE list_bool_or(list_transform(
    generate_series(1, greatest(length(mine), length(theirs))),
    lambda place: left(mine, place - 1) = left(theirs, place - 1) AND (
        mine[place + 1:] IN (theirs[place:], theirs[place + 1:])
        OR mine[place:] = theirs[place + 1:]
    )
))
