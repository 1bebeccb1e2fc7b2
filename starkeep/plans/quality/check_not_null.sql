WITH ids (table_name, column_name, loaded_at, id) AS (
    SELECT 'stg_customers', 'customer_id', loaded_at, customer_id FROM stg_customers
    UNION ALL
    SELECT 'stg_products', 'product_id', loaded_at, product_id FROM stg_products
    UNION ALL
    SELECT 'stg_stores', 'store_id', loaded_at, store_id FROM stg_stores
    UNION ALL
    SELECT 'stg_sales', 'customer_id', loaded_at, customer_id FROM stg_sales
    UNION ALL
    SELECT 'stg_sales', 'product_id', loaded_at, product_id FROM stg_sales
    UNION ALL
    SELECT 'stg_sales', 'store_id', loaded_at, store_id FROM stg_sales
)
SELECT table_name, column_name, loaded_at,
    count(*) AS staged_rows, count(*) - count(id) AS null_rows, null_rows = 0 AS passed
FROM ids
GROUP BY table_name, column_name, loaded_at
