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
),
facts AS (
    SELECT sale_date, product_id, quantity, total_amount, loaded_at FROM bound WHERE accepted
    UNION ALL
    SELECT sale_date, product_id, quantity, total_amount, NULL FROM fact_sales
)
SELECT sale_date, product_id,
    count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    max(loaded_at) AS updated_at
FROM facts
GROUP BY sale_date, product_id
