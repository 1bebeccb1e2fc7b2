WITH priced AS (
    SELECT product_id, quantity,
        ((total_amount * 200)::BIGINT + quantity) // (2 * quantity::BIGINT) AS cents
    FROM fact_sales
    WHERE quantity > 0 AND cents > 0
),
centred AS (
    SELECT product_id,
        ln(cents) - avg(ln(cents)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM priced
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT cents) OVER product > 1
)
SELECT lower(rtrim(coalesce(p.category, ''), ' ')) AS category,
    count(DISTINCT product_id) AS products,
    count(*) AS sale_count,
    if(count(*) >= 30, round(sum(x * y) / sum(x * x), 12), NULL) AS elasticity
FROM centred
JOIN dim_products p USING (product_id)
GROUP BY 1
