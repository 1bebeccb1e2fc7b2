WITH snapshot AS (
    SELECT * FROM stg_products WHERE loaded_at = (SELECT min(loaded_at) FROM stg_products)
),
accepted AS (
    SELECT *, loaded_at::DATE AS load_day
    FROM (
        SELECT DISTINCT loaded_at, product_id, product_name, category, brand, price
        FROM snapshot
        WHERE product_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
),
judged AS (
    SELECT d.*,
        CASE
            WHEN d.is_current IS NOT TRUE THEN 'kept'
            WHEN NOT EXISTS (FROM snapshot WHERE product_id = d.product_id) THEN 'retired'
            WHEN s.product_id IS NOT NULL AND (
                lower(rtrim(coalesce(d.product_name, ''), ' '))
                    <> lower(rtrim(coalesce(s.product_name, ''), ' '))
                OR lower(rtrim(coalesce(d.category, ''), ' '))
                    <> lower(rtrim(coalesce(s.category, ''), ' '))
                OR lower(rtrim(coalesce(d.brand, ''), ' '))
                    <> lower(rtrim(coalesce(s.brand, ''), ' '))
                OR d.price IS DISTINCT FROM s.price
            ) THEN 'expired'
            ELSE 'kept'
        END AS action_taken
    FROM dim_product_history d
    LEFT JOIN accepted s ON s.product_id = d.product_id
)
SELECT version_sk, product_id, product_name, category, brand, price, start_date,
    if(action_taken = 'kept', end_date, (SELECT min(loaded_at)::DATE - 1 FROM snapshot))
        AS end_date,
    is_current AND action_taken = 'kept' AS is_current,
    action_taken
FROM judged
UNION ALL
SELECT (SELECT coalesce(max(version_sk), 0) FROM judged) + row_number() OVER (
        ORDER BY product_id IN (SELECT product_id FROM judged WHERE is_current), product_id
    ),
    product_id, product_name, category, brand, price, load_day, DATE '9999-12-31', true, 'inserted'
FROM accepted
WHERE product_id NOT IN (SELECT product_id FROM judged WHERE is_current AND action_taken = 'kept')
