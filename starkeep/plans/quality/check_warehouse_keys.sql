WITH stored (table_name, column_name, key_value) AS (
    SELECT 'fact_sales', 'sale_id', sale_id FROM fact_sales
    UNION ALL
    SELECT 'dim_products', 'product_sk', product_sk FROM dim_products
    UNION ALL
    SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL
    SELECT 'dim_customers', 'customer_sk', customer_sk FROM dim_customers
    UNION ALL
    SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers WHERE is_current
    UNION ALL
    SELECT 'dim_stores', 'store_sk', store_sk FROM dim_stores
    UNION ALL
    SELECT 'dim_stores', 'store_id', store_id FROM dim_stores WHERE is_current
    UNION ALL
    SELECT 'dim_product_history', 'version_sk', version_sk FROM dim_product_history
    UNION ALL
    SELECT 'dim_product_history', 'product_id', product_id FROM dim_product_history WHERE is_current
)
SELECT *, count(*) AS row_count FROM stored GROUP BY ALL HAVING row_count > 1
