WITH priced AS (
    SELECT f.*, v.price::DECIMAL(25, 2) AS price_then, p.price::DECIMAL(25, 2) AS price_now
    FROM fact_sales f
    JOIN dim_products p ON p.product_id = f.product_id
    JOIN dim_product_history v
        ON v.product_id = f.product_id AND f.sale_date BETWEEN v.start_date AND v.end_date
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY start_date DESC, version_sk DESC) = 1
)
SELECT product_id,
    count(*) AS sale_count,
    sum(total_amount) AS charged,
    sum(quantity * price_then) AS at_sale_day_price,
    sum(quantity * price_now) AS at_todays_price,
    count(*) FILTER (total_amount <> quantity * price_then) AS mispriced_sales
FROM priced
WHERE quantity IS NOT NULL AND total_amount IS NOT NULL
    AND price_then IS NOT NULL AND price_now IS NOT NULL
GROUP BY product_id
