-- Without sale_id, which is unique and above the stored ids, but has no fixed value.
WITH first_batch AS (
    SELECT least(
        (SELECT min(loaded_at) FROM stg_customers),
        (SELECT min(loaded_at) FROM stg_products),
        (SELECT min(loaded_at) FROM stg_stores),
        (SELECT min(loaded_at) FROM stg_sales)
    )
),
customers AS (
    SELECT *
    FROM (
        SELECT DISTINCT customer_id, full_name, city, email
        FROM stg_customers
        WHERE customer_id IS NOT NULL AND loaded_at = (FROM first_batch)
    )
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
        AND coalesce(length(full_name), 0) <= 100
        AND coalesce(length(city), 0) <= 100
        AND coalesce(length(email), 0) <= 100
),
products AS (
    SELECT *
    FROM (
        SELECT DISTINCT product_id, product_name, category, price
        FROM stg_products
        WHERE product_id IS NOT NULL AND loaded_at = (FROM first_batch)
    )
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
        AND coalesce(length(product_name), 0) <= 100
        AND coalesce(length(category), 0) <= 100
),
stores AS (
    SELECT *
    FROM (
        SELECT DISTINCT store_id, store_name, city
        FROM stg_stores
        WHERE store_id IS NOT NULL AND loaded_at = (FROM first_batch)
    )
    QUALIFY count(*) OVER (PARTITION BY store_id) = 1
        AND coalesce(length(store_name), 0) <= 100
        AND coalesce(length(city), 0) <= 100
)
SELECT full_name, product_name, store_name, quantity,
    TRY_CAST(quantity * price::DECIMAL(25, 2) AS DECIMAL(10, 2)) AS total_amount
FROM stg_sales
JOIN customers USING (customer_id)
JOIN products USING (product_id)
JOIN stores USING (store_id)
WHERE loaded_at = (FROM first_batch)
    AND coalesce(abs(quantity * price::DECIMAL(25, 2)) < 100000000, true)
