SELECT sale_id, 'customer_sk' AS column_name, customer_sk AS missing_key
FROM fact_sales
ANTI JOIN dim_customers USING (customer_sk)
WHERE customer_sk IS NOT NULL
UNION ALL
SELECT sale_id, 'product_id' AS column_name, product_id AS missing_key
FROM fact_sales
ANTI JOIN dim_products USING (product_id)
WHERE product_id IS NOT NULL
UNION ALL
SELECT sale_id, 'store_sk' AS column_name, store_sk AS missing_key
FROM fact_sales
ANTI JOIN dim_stores USING (store_sk)
WHERE store_sk IS NOT NULL
