SELECT store_id, sale_date,
    count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(quantity * price::DECIMAL(25, 2)), 0) AS revenue,
    count(*) FILTER (quantity IS NULL OR price IS NULL) AS unpriced_sales
FROM stg_sales
LEFT JOIN dim_products USING (product_id)
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
