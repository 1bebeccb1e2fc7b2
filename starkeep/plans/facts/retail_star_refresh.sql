-- Without sale_id, which is unique and above the stored ids, but has no fixed value.
-- Follows the current versions from batch to batch. A new version is its member's only current
-- one, so it needs no key here.
WITH RECURSIVE batches AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS step
    FROM (
        SELECT loaded_at FROM stg_customers
        UNION SELECT loaded_at FROM stg_stores
        UNION SELECT loaded_at FROM stg_sales
    )
),
customers AS (
    SELECT *
    FROM (
        SELECT DISTINCT loaded_at, customer_id, full_name, city, email
        FROM stg_customers
        WHERE customer_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY customer_id, loaded_at) = 1
        AND coalesce(length(full_name), 0) <= 100
        AND coalesce(length(city), 0) <= 100
        AND coalesce(length(email), 0) <= 100
),
products AS (
    SELECT *
    FROM (
        SELECT DISTINCT loaded_at, product_id, product_name, category, price
        FROM stg_products
        WHERE product_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
        AND coalesce(length(product_name), 0) <= 100
        AND coalesce(length(category), 0) <= 100
),
stores AS (
    SELECT *
    FROM (
        SELECT DISTINCT loaded_at, store_id, store_name, city
        FROM stg_stores
        WHERE store_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY store_id, loaded_at) = 1
        AND coalesce(length(store_name), 0) <= 100
        AND coalesce(length(city), 0) <= 100
),
current_customers AS (
    SELECT 0::BIGINT AS step, customer_sk, customer_id, full_name, city, email
    FROM dim_customers
    WHERE is_current
    UNION ALL (
        WITH surviving AS (
            SELECT d.* REPLACE (b.step AS step)
            FROM current_customers d
            JOIN batches b ON b.step = d.step + 1
            ANTI JOIN customers s
                ON s.loaded_at = b.loaded_at AND s.customer_id = d.customer_id AND (
                    lower(rtrim(coalesce(d.full_name, ''), ' '))
                        <> lower(rtrim(coalesce(s.full_name, ''), ' '))
                    OR lower(rtrim(coalesce(d.city, ''), ' '))
                        <> lower(rtrim(coalesce(s.city, ''), ' '))
                    OR lower(rtrim(coalesce(d.email, ''), ' '))
                        <> lower(rtrim(coalesce(s.email, ''), ' '))
                )
        )
        SELECT * FROM surviving
        UNION ALL
        SELECT step, NULL, customer_id, full_name, city, email
        FROM customers
        JOIN batches USING (loaded_at)
        ANTI JOIN surviving USING (customer_id)
        WHERE step = (SELECT max(step) + 1 FROM current_customers)
    )
),
current_stores AS (
    SELECT 0::BIGINT AS step, store_sk, store_id, store_name, city
    FROM dim_stores
    WHERE is_current
    UNION ALL (
        WITH surviving AS (
            SELECT d.* REPLACE (b.step AS step)
            FROM current_stores d
            JOIN batches b ON b.step = d.step + 1
            ANTI JOIN stores s
                ON s.loaded_at = b.loaded_at AND s.store_id = d.store_id AND (
                    lower(rtrim(coalesce(d.store_name, ''), ' '))
                        <> lower(rtrim(coalesce(s.store_name, ''), ' '))
                    OR lower(rtrim(coalesce(d.city, ''), ' '))
                        <> lower(rtrim(coalesce(s.city, ''), ' '))
                )
        )
        SELECT * FROM surviving
        UNION ALL
        SELECT step, NULL, store_id, store_name, city
        FROM stores
        JOIN batches USING (loaded_at)
        ANTI JOIN surviving USING (store_id)
        WHERE step = (SELECT max(step) + 1 FROM current_stores)
    )
),
product_states AS (
    SELECT loaded_at AS since, product_id, product_name, price FROM products
    UNION ALL
    SELECT TIMESTAMP '0001-01-01', product_id, product_name, price FROM dim_products
),
bound AS (
    SELECT s.*, full_name, c.city AS customer_city, store_name, t.city AS store_city,
        quantity * price::DECIMAL(25, 2) AS amount
    FROM stg_sales s
    JOIN batches USING (loaded_at)
    JOIN (
        FROM current_customers
        QUALIFY row_number() OVER (PARTITION BY step, customer_id ORDER BY customer_sk DESC) = 1
    ) c USING (step, customer_id)
    JOIN (
        FROM current_stores
        QUALIFY row_number() OVER (PARTITION BY step, store_id ORDER BY store_sk DESC) = 1
    ) t USING (step, store_id)
    ASOF JOIN product_states p ON p.product_id = s.product_id AND p.since <= s.loaded_at
)
SELECT customer_id, product_id, store_id, sale_date, quantity, loaded_at,
    full_name, customer_city, product_name, store_name, store_city,
    TRY_CAST(amount AS DECIMAL(10, 2)) AS total_amount
FROM bound
JOIN (
    FROM product_states QUALIFY since = max(since) OVER (PARTITION BY product_id)
) USING (product_id)
WHERE coalesce(abs(amount) < 100000000, true)
