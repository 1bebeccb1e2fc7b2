WITH current_customers AS (
    SELECT *
    FROM dim_customers
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
),
current_stores AS (
    SELECT *
    FROM dim_stores
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_sk DESC) = 1
),
bound AS (
    SELECT s.*, customer_sk, store_sk, product_sk,
        coalesce(abs(quantity * price::DECIMAL(25, 2)) >= 100000000, false) AS amount_overflow,
        TRY_CAST(quantity * price::DECIMAL(25, 2) AS DECIMAL(10, 2)) AS total_amount,
        customer_sk IS NOT NULL AND store_sk IS NOT NULL AND product_sk IS NOT NULL
            AND NOT amount_overflow AS accepted
    FROM stg_sales s
    LEFT JOIN current_customers USING (customer_id)
    LEFT JOIN current_stores USING (store_id)
    LEFT JOIN dim_products USING (product_id)
)
SELECT customer_id, product_id, store_id, sale_date, quantity, loaded_at,
    CASE
        WHEN customer_id IS NULL THEN 'null'
        WHEN customer_id NOT IN (SELECT customer_id FROM dim_customers) THEN 'unknown'
        WHEN customer_sk IS NULL THEN 'not_current'
    END AS customer_fault,
    CASE
        WHEN product_id IS NULL THEN 'null'
        WHEN product_sk IS NULL THEN 'unknown'
    END AS product_fault,
    CASE
        WHEN store_id IS NULL THEN 'null'
        WHEN store_id NOT IN (SELECT store_id FROM dim_stores) THEN 'unknown'
        WHEN store_sk IS NULL THEN 'not_current'
    END AS store_fault,
    amount_overflow
FROM bound
WHERE NOT accepted
