WITH ever_loaded AS (
    SELECT sale_date, product_id, quantity, total_amount, loaded_at AS load,
        NULL::TIMESTAMP AS added_at
    FROM fact_sales
    LEFT JOIN fact_lineage USING (sale_id)
    UNION ALL
    SELECT sale_date, product_id, quantity, quantity * price::DECIMAL(25, 2) AS amount,
        replaces_load, loaded_at
    FROM sales_corrections
    JOIN dim_products USING (product_id)
    WHERE customer_id IN (SELECT customer_id FROM dim_customers WHERE is_current)
        AND store_id IN (SELECT store_id FROM dim_stores WHERE is_current)
        AND coalesce(abs(amount) < 100000000, true)
),
facts AS (
    SELECT *, (
        SELECT min(loaded_at)
        FROM sales_corrections
        WHERE replaces_load = load AND coalesce(loaded_at > added_at, true)
    ) AS removed_at
    FROM ever_loaded
)
SELECT sale_date, product_id,
    count(*) FILTER (removed_at IS NULL) AS sale_count,
    coalesce(sum(quantity) FILTER (removed_at IS NULL), 0)::BIGINT AS units,
    coalesce(sum(total_amount) FILTER (removed_at IS NULL), 0)::DECIMAL(20, 2) AS revenue,
    max(coalesce(removed_at, added_at)) AS updated_at
FROM facts
GROUP BY sale_date, product_id
HAVING sale_count > 0
