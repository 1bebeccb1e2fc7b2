WITH oldest_batch AS (
    SELECT * FROM stg_products WHERE loaded_at = (SELECT min(loaded_at) FROM stg_products)
),
accepted AS (
    SELECT *, loaded_at::DATE AS load_day
    FROM (
        SELECT DISTINCT loaded_at, product_id, product_name, category, brand, price
        FROM oldest_batch
        WHERE product_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
        AND coalesce(length(product_name), 0) <= 100
        AND coalesce(length(category), 0) <= 50
        AND coalesce(length(brand), 0) <= 50
)
SELECT row_number() OVER (ORDER BY product_id) AS version_sk,
    product_id, product_name, category, brand, price,
    load_day AS start_date, DATE '9999-12-31' AS end_date, true AS is_current
FROM accepted
