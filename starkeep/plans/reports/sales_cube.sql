WITH sales AS (
    SELECT customer_id, quantity, total_amount,
        date_trunc('month', sale_date)::DATE AS sale_month,
        lower(rtrim(coalesce(p.category, ''), ' ')) AS category,
        lower(rtrim(coalesce(s.city, ''), ' ')) AS store_city
    FROM fact_sales
    JOIN dim_customers USING (customer_sk)
    JOIN dim_products p USING (product_id)
    JOIN dim_stores s USING (store_sk)
    WHERE sale_date IS NOT NULL
)
SELECT sale_month, category, store_city,
    count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT customer_id) AS customers
FROM sales
GROUP BY CUBE (sale_month, category, store_city)
HAVING count(*) > 0
