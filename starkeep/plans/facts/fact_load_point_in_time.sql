WITH bound AS (
    SELECT *,
        (
            SELECT v.customer_sk
            FROM dim_customers v
            WHERE v.customer_id = s.customer_id
                AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
            ORDER BY v.start_date DESC, v.customer_sk DESC
            LIMIT 1
        ) AS customer_sk,
        (
            SELECT v.store_sk
            FROM dim_stores v
            WHERE v.store_id = s.store_id
                AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
            ORDER BY v.start_date DESC, v.store_sk DESC
            LIMIT 1
        ) AS store_sk,
        (
            SELECT v.version_sk
            FROM dim_product_history v
            WHERE v.product_id = s.product_id
                AND v.start_date <= s.sale_date AND s.sale_date <= v.end_date
            ORDER BY v.start_date DESC, v.version_sk DESC
            LIMIT 1
        ) AS version_sk
    FROM stg_sales s
)
SELECT bound.*,
    TRY_CAST(quantity * price::DECIMAL(25, 2) AS DECIMAL(10, 2)) AS total_amount,
    customer_sk IS NOT NULL AND store_sk IS NOT NULL AND version_sk IS NOT NULL
        AND coalesce(abs(quantity * price::DECIMAL(25, 2)) < 100000000, true) AS accepted
FROM bound
LEFT JOIN dim_product_history USING (version_sk)
