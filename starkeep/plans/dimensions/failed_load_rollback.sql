WITH faults AS (
    SELECT loaded_at,
        count(*) AS staged_rows,
        count(*) - count(product_id) AS null_id_rows,
        count(DISTINCT product_id) FILTER (copies > 1) AS repeated_ids,
        count(*) FILTER (
            length(product_name) > 100 OR length(category) > 50 OR length(supplier) > 100
        ) AS over_long_rows,
        if(null_id_rows + repeated_ids + over_long_rows > 0, 'rolled_back', 'committed') AS outcome
    FROM (SELECT *, count(*) OVER (PARTITION BY loaded_at, product_id) AS copies FROM stg_products)
    GROUP BY loaded_at
),
added AS (
    SELECT product_id, min(loaded_at) AS added_at
    FROM stg_products
    JOIN faults USING (loaded_at)
    ANTI JOIN dim_products USING (product_id)
    WHERE outcome = 'committed'
    GROUP BY product_id
)
SELECT *,
    (SELECT count(*) FROM dim_products)
        + (SELECT count(*) FROM added WHERE added_at <= loaded_at) AS dimension_rows
FROM faults
