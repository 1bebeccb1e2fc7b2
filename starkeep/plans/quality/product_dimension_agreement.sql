WITH current_versions AS (
    SELECT *
    FROM dim_product_history
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY version_sk DESC) = 1
),
compared AS (
    SELECT product_id,
        lower(rtrim(coalesce(p.product_name, ''), ' '))
            <> lower(rtrim(coalesce(v.product_name, ''), ' ')) AS other_name,
        lower(rtrim(coalesce(p.category, ''), ' '))
            <> lower(rtrim(coalesce(v.category, ''), ' ')) AS other_category,
        p.price IS DISTINCT FROM v.price AS other_price,
        CASE
            WHEN version_sk IS NULL THEN 'only_type1'
            WHEN product_sk IS NULL THEN 'only_type2'
            WHEN other_name OR other_category OR other_price THEN 'differs'
        END AS finding,
        p.price AS type1_price, v.price AS type2_price
    FROM dim_products p
    FULL JOIN current_versions v USING (product_id)
)
SELECT product_id, finding,
    if(finding = 'differs', other_name, NULL) AS name_differs,
    if(finding = 'differs', other_category, NULL) AS category_differs,
    if(finding = 'differs', other_price, NULL) AS price_differs,
    type1_price, type2_price
FROM compared
WHERE finding IS NOT NULL
