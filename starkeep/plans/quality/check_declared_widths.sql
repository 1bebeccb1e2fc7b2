WITH texts AS (
    SELECT 'stg_customers' AS table_name, loaded_at, customer_id AS business_id, column_name, value
    FROM stg_customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (full_name, city, email))
    UNION ALL
    SELECT 'stg_products' AS table_name, loaded_at, product_id AS business_id, column_name, value
    FROM stg_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_name, category, brand, supplier))
    UNION ALL
    SELECT 'stg_stores' AS table_name, loaded_at, store_id AS business_id, column_name, value
    FROM stg_stores
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (store_name, city))
)
SELECT table_name, loaded_at, business_id, column_name,
    if(column_name IN ('city', 'category', 'brand') AND table_name <> 'stg_stores', 50, 100)
        AS declared_width,
    length(value)::INTEGER AS actual_length
FROM texts
WHERE actual_length > declared_width
