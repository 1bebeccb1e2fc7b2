WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY start_date, version_sk) AS place
    FROM dim_product_history
    WHERE start_date IS NOT NULL
),
compared AS (
    SELECT v.start_date, v.place > 1 AS later,
        lower(rtrim(coalesce(p.product_name, ''), ' '))
            <> lower(rtrim(coalesce(v.product_name, ''), ' ')) AS new_name,
        lower(rtrim(coalesce(p.category, ''), ' '))
            <> lower(rtrim(coalesce(v.category, ''), ' ')) AS new_category,
        lower(rtrim(coalesce(p.brand, ''), ' '))
            <> lower(rtrim(coalesce(v.brand, ''), ' ')) AS new_brand,
        p.price IS DISTINCT FROM v.price AS new_price
    FROM numbered v
    LEFT JOIN numbered p ON p.product_id = v.product_id AND p.place = v.place - 1
)
SELECT date_trunc('month', start_date)::DATE AS start_month,
    count(*) AS versions,
    count(*) FILTER (NOT later) AS first_versions,
    count(*) FILTER (later AND new_name) AS name_changes,
    count(*) FILTER (later AND new_category) AS category_changes,
    count(*) FILTER (later AND new_brand) AS brand_changes,
    count(*) FILTER (later AND new_price) AS price_changes,
    count(*) FILTER (
        later AND NOT (new_name OR new_category OR new_brand OR new_price)
    ) AS needless_versions
FROM compared
GROUP BY start_month
