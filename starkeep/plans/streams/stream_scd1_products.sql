SELECT *
FROM (
    SELECT product_id, product_name, category, price, supplier, loaded_at FROM stg_products
    UNION ALL
    SELECT product_id, product_name, category, price, supplier, NULL FROM dim_products
)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY loaded_at DESC NULLS LAST, price DESC NULLS LAST, product_name DESC NULLS LAST,
        category DESC NULLS LAST, supplier DESC NULLS LAST
) = 1
