SELECT 'dim_customers' AS table_name, customer_id AS business_id, min(loaded_at) AS first_staged_at
FROM stg_customers
ANTI JOIN (FROM dim_customers WHERE is_current) USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT 'dim_products' AS table_name, product_id AS business_id, min(loaded_at) AS first_staged_at
FROM stg_products
ANTI JOIN dim_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
UNION ALL
SELECT 'dim_stores' AS table_name, store_id AS business_id, min(loaded_at) AS first_staged_at
FROM stg_stores
ANTI JOIN (FROM dim_stores WHERE is_current) USING (store_id)
WHERE store_id IS NOT NULL
GROUP BY store_id
