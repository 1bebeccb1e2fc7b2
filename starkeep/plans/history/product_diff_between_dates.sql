WITH earlier AS (
    SELECT *
    FROM dim_product_history
    WHERE DATE '2024-06-30' BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY start_date DESC, version_sk DESC
    ) = 1
),
later AS (
    SELECT *
    FROM dim_product_history
    WHERE DATE '2025-06-30' BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY start_date DESC, version_sk DESC
    ) = 1
)
SELECT product_id,
    CASE
        WHEN o.version_sk IS NULL THEN 'added'
        WHEN n.version_sk IS NULL THEN 'removed'
        WHEN lower(rtrim(coalesce(o.product_name, ''), ' '))
                <> lower(rtrim(coalesce(n.product_name, ''), ' '))
            OR lower(rtrim(coalesce(o.category, ''), ' '))
                <> lower(rtrim(coalesce(n.category, ''), ' '))
            OR lower(rtrim(coalesce(o.brand, ''), ' '))
                <> lower(rtrim(coalesce(n.brand, ''), ' '))
            OR o.price IS DISTINCT FROM n.price
        THEN 'changed'
    END AS change_type,
    o.version_sk AS old_version_sk, n.version_sk AS new_version_sk,
    o.category AS old_category, n.category AS new_category,
    o.price AS old_price, n.price AS new_price
FROM earlier o
FULL JOIN later n USING (product_id)
WHERE change_type IS NOT NULL
