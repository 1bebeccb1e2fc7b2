WITH variants AS (
    SELECT 'stg_customers' AS table_name, customer_id AS business_id, *, count(*) AS copies
    FROM stg_customers
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'stg_products' AS table_name, product_id AS business_id, *, count(*) AS copies
    FROM stg_products
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'stg_stores' AS table_name, store_id AS business_id, *, count(*) AS copies
    FROM stg_stores
    GROUP BY ALL
)
SELECT table_name, loaded_at, business_id,
    sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM variants
WHERE business_id IS NOT NULL
GROUP BY table_name, loaded_at, business_id
HAVING row_count > 1
