WITH loads AS (
    SELECT loaded_at, count(*) AS fact_rows, coalesce(sum(total_amount), 0) AS amount,
        list_sort(list(
            (customer_sk, product_id, store_sk, sale_date, quantity, total_amount)::VARCHAR
        )) AS content
    FROM fact_sales
    LEFT JOIN fact_lineage USING (sale_id)
    GROUP BY loaded_at
),
judged AS (
    SELECT *, min(loaded_at) OVER (PARTITION BY content) AS earliest,
        coalesce(loaded_at > earliest, false) AS repeats
    FROM loads
)
SELECT loaded_at,
    if(repeats, earliest, NULL) AS repeat_of,
    fact_rows,
    if(repeats, 0, fact_rows) AS kept_rows,
    if(repeats, amount, 0)::DECIMAL(20, 2) AS removed_amount
FROM judged
