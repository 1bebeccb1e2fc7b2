WITH texts AS (
    SELECT 'stg_customers' AS table_name, loaded_at, column_name, value
    FROM stg_customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (full_name, city, email))
    UNION ALL
    SELECT 'stg_products' AS table_name, loaded_at, column_name, value
    FROM stg_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_name, category, brand, supplier))
    UNION ALL
    SELECT 'stg_stores' AS table_name, loaded_at, column_name, value
    FROM stg_stores
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (store_name, city))
)
SELECT table_name, loaded_at, column_name,
    count(*) AS staged_rows,
    count(*) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
    count(DISTINCT value) AS distinct_raw,
    count(DISTINCT lower(rtrim(coalesce(value, ''), ' '))) AS distinct_compared,
    max(length(value))::INTEGER AS max_length
FROM texts
GROUP BY table_name, loaded_at, column_name
