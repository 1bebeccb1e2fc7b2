WITH marked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY customer_sk, product_id, store_sk, sale_date, quantity, total_amount
            ORDER BY sale_id
        ) > 1 AS surplus
    FROM fact_sales
)
SELECT sale_date,
    count(*) AS fact_rows,
    count(*) FILTER (surplus) AS surplus_rows,
    coalesce(sum(total_amount) FILTER (surplus), 0)::DECIMAL(20, 2) AS surplus_amount,
    min(sale_id) FILTER (surplus) AS first_surplus_id,
    max(sale_id) FILTER (surplus) AS last_surplus_id
FROM marked
GROUP BY sale_date
HAVING surplus_rows > 0
