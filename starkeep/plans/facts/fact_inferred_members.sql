WITH arrivals AS (
    SELECT *
    FROM (
        SELECT *
        FROM (SELECT DISTINCT * FROM stg_customers)
        QUALIFY count(*) OVER (PARTITION BY customer_id, loaded_at) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at) = 1
),
early AS (
    SELECT customer_id, min(s.loaded_at) AS inferred_at, count(*) AS early_sales
    FROM stg_sales s
    LEFT JOIN arrivals a USING (customer_id)
    ANTI JOIN dim_customers USING (customer_id)
    WHERE customer_id IS NOT NULL AND (a.loaded_at IS NULL OR a.loaded_at > s.loaded_at)
    GROUP BY customer_id
)
SELECT customer_id,
    (SELECT coalesce(max(customer_sk), 0) FROM dim_customers)
        + row_number() OVER (ORDER BY inferred_at, customer_id) AS customer_sk,
    inferred_at, early_sales, loaded_at AS completed_at, full_name, city, email
FROM early
LEFT JOIN arrivals USING (customer_id)
