SELECT product_id,
    nullif(trim(product_name, ' '), '') AS product_name,
    nullif(trim(category, ' '), '') AS category,
    price,
    nullif(trim(supplier, ' '), '') AS supplier,
    loaded_at
FROM stg_products
