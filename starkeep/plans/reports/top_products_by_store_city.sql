WITH totals AS (
    SELECT lower(rtrim(coalesce(city, ''), ' ')) AS store_city,
        year(sale_date)::INTEGER AS sale_year, product_id, product_name,
        sum(total_amount)::DECIMAL(20, 2) AS revenue, count(*) AS sale_count
    FROM fact_sales
    JOIN dim_products USING (product_id)
    JOIN dim_stores USING (store_sk)
    WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT store_city, sale_year,
    row_number() OVER (
        PARTITION BY store_city, sale_year ORDER BY revenue DESC, product_id
    )::INTEGER AS revenue_rank,
    product_id, product_name, revenue, sale_count
FROM totals
QUALIFY revenue_rank <= 5
