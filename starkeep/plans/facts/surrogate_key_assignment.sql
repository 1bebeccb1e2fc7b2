SELECT
    (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + row_number() OVER (
        ORDER BY loaded_at, customer_id NULLS FIRST, product_id NULLS FIRST, store_id NULLS FIRST,
            sale_date NULLS FIRST, quantity NULLS FIRST
    ) AS sale_id,
    *
FROM stg_sales
