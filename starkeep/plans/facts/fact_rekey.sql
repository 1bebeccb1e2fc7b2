WITH corrected AS (
    SELECT sale_id, sale_date,
        s.customer_sk AS old_customer_sk,
        coalesce((
            SELECT v.customer_sk
            FROM dim_customers v
            WHERE v.customer_id = c.customer_id
                AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
            ORDER BY v.start_date DESC, v.customer_sk DESC
            LIMIT 1
        ), s.customer_sk) AS new_customer_sk,
        s.store_sk AS old_store_sk,
        coalesce((
            SELECT v.store_sk
            FROM dim_stores v
            WHERE v.store_id = t.store_id
                AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
            ORDER BY v.start_date DESC, v.store_sk DESC
            LIMIT 1
        ), s.store_sk) AS new_store_sk
    FROM fact_sales s
    LEFT JOIN dim_customers c ON c.customer_sk = s.customer_sk
    LEFT JOIN dim_stores t ON t.store_sk = s.store_sk
)
SELECT * FROM corrected WHERE old_customer_sk <> new_customer_sk OR old_store_sk <> new_store_sk
