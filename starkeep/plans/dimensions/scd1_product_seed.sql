WITH oldest_batch AS (
    SELECT * FROM stg_products WHERE loaded_at = (SELECT min(loaded_at) FROM stg_products)
),
accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT loaded_at, product_id, product_name, category, price, supplier
        FROM oldest_batch
        WHERE product_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
        AND coalesce(length(product_name), 0) <= 100
        AND coalesce(length(category), 0) <= 50
        AND coalesce(length(supplier), 0) <= 100
)
SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_sk,
    product_name, category, price, supplier, loaded_at AS created_at, loaded_at AS modified_at
FROM accepted
