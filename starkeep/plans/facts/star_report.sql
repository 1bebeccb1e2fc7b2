SELECT sale_id, full_name, product_name, store_name, quantity, total_amount
FROM fact_sales
JOIN dim_customers USING (customer_sk)
JOIN dim_products USING (product_id)
JOIN dim_stores USING (store_sk)
