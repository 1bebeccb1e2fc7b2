SELECT *,
    (
        SELECT min(c.loaded_at)
        FROM stg_customers c
        WHERE c.customer_id = s.customer_id
            AND c.loaded_at BETWEEN s.loaded_at - INTERVAL 30 DAY AND s.loaded_at + INTERVAL 30 DAY
    ) AS customer_seen_at
FROM stg_sales s
ANTI JOIN dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL
