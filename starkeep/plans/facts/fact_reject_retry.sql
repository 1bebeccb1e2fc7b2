WITH customers AS (
    SELECT *
    FROM (
        SELECT *
        FROM (SELECT DISTINCT * FROM stg_customers)
        QUALIFY count(*) OVER (PARTITION BY customer_id, loaded_at) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at) = 1
),
products AS (
    SELECT *
    FROM (
        SELECT *
        FROM (SELECT DISTINCT * FROM stg_products)
        QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at) = 1
),
stores AS (
    SELECT *
    FROM (
        SELECT *
        FROM (SELECT DISTINCT * FROM stg_stores)
        QUALIFY count(*) OVER (PARTITION BY store_id, loaded_at) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY loaded_at) = 1
),
timed AS (
    SELECT s.*,
        if(
            s.customer_id IN (SELECT customer_id FROM dim_customers WHERE is_current),
            s.loaded_at,
            customers.loaded_at
        ) AS customer_known,
        if(
            s.product_id IN (SELECT product_id FROM dim_products),
            s.loaded_at,
            products.loaded_at
        ) AS product_known,
        if(
            s.store_id IN (SELECT store_id FROM dim_stores WHERE is_current),
            s.loaded_at,
            stores.loaded_at
        ) AS store_known
    FROM stg_sales s
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN stores USING (store_id)
)
SELECT customer_id, product_id, store_id, sale_date, quantity, loaded_at,
    CASE
        WHEN customer_known IS NOT NULL AND product_known IS NOT NULL AND store_known IS NOT NULL
        THEN greatest(customer_known, product_known, store_known)
    END AS released_at
FROM timed
WHERE released_at IS NULL OR released_at > loaded_at
