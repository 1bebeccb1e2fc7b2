WITH accepted AS (
    SELECT *, loaded_at::DATE AS load_day
    FROM (
        SELECT DISTINCT loaded_at, product_id, product_name, category, price
        FROM stg_products
        WHERE product_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
        AND coalesce(length(product_name), 0) <= 100
        AND coalesce(length(category), 0) <= 100
)
SELECT product_id, product_name, category, price
FROM accepted
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC) = 1
UNION ALL
SELECT product_id, product_name, category, price
FROM dim_products
ANTI JOIN accepted USING (product_id)
