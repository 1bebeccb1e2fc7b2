WITH pairs AS (
    SELECT loaded_at,
        [d.product_name, d.category, d.supplier] AS old_raw,
        [s.product_name, s.category, s.supplier] AS new_raw,
        list_transform(old_raw, lambda value: rtrim(coalesce(value, ''), ' ')) AS old_cased,
        list_transform(new_raw, lambda value: rtrim(coalesce(value, ''), ' ')) AS new_cased,
        list_transform(old_cased, lambda value: lower(value))
            <> list_transform(new_cased, lambda value: lower(value)) AS reworded,
        d.price IS DISTINCT FROM s.price AS repriced,
        coalesce(d.price, 0) <> coalesce(s.price, 0) AS revalued
    FROM stg_products s
    JOIN dim_products d USING (product_id)
)
SELECT loaded_at,
    unnest(['exact', 'case_sensitive', 'type2', 'type1']) AS rule_name,
    count(*) AS matched_rows,
    unnest([
        count(*) FILTER (old_raw IS DISTINCT FROM new_raw OR repriced),
        count(*) FILTER (old_cased <> new_cased OR repriced),
        count(*) FILTER (reworded OR repriced),
        count(*) FILTER (reworded OR revalued)
    ]) AS changed_rows
FROM pairs
GROUP BY loaded_at
