-- Applies one batch per step: close the current versions that differ, then open what is missing.
WITH RECURSIVE batches AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS step
    FROM (SELECT DISTINCT loaded_at FROM stg_products)
),
accepted AS (
    SELECT *, loaded_at::DATE AS load_day
    FROM (
        SELECT DISTINCT loaded_at, product_id, product_name, category, brand, supplier, price
        FROM stg_products
        WHERE product_id IS NOT NULL
    )
    JOIN batches USING (loaded_at)
    QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
),
states AS (
    SELECT 0::BIGINT AS step, version_sk, h.product_id, h.product_name, h.category, brand,
        supplier, h.price, start_date, end_date, is_current
    FROM dim_product_history h
    LEFT JOIN dim_products p ON p.product_id = h.product_id AND h.is_current
    UNION ALL (
        WITH compared AS (
            SELECT b.step, d.version_sk, d.product_id,
                d.product_name, d.category, d.brand, d.supplier, d.price,
                d.start_date, d.end_date, d.is_current, s.load_day,
                coalesce(d.is_current AND s.product_id IS NOT NULL AND (
                    lower(rtrim(coalesce(d.product_name, ''), ' '))
                        <> lower(rtrim(coalesce(s.product_name, ''), ' '))
                    OR lower(rtrim(coalesce(d.category, ''), ' '))
                        <> lower(rtrim(coalesce(s.category, ''), ' '))
                    OR lower(rtrim(coalesce(d.brand, ''), ' '))
                        <> lower(rtrim(coalesce(s.brand, ''), ' '))
                    OR lower(rtrim(coalesce(d.supplier, ''), ' '))
                        <> lower(rtrim(coalesce(s.supplier, ''), ' '))
                    OR d.price IS DISTINCT FROM s.price
                ), false) AS closes
            FROM states d
            JOIN batches b ON b.step = d.step + 1
            LEFT JOIN accepted s ON s.step = b.step AND s.product_id = d.product_id
        ),
        standing AS (
            SELECT product_id, bool_and(closes) AS all_closed
            FROM compared
            WHERE is_current
            GROUP BY product_id
        )
        SELECT step, version_sk, product_id, product_name, category, brand, supplier, price,
            start_date, if(closes, load_day - 1, end_date), is_current AND NOT closes
        FROM compared
        UNION ALL
        SELECT step,
            (SELECT coalesce(max(version_sk), 0) FROM compared)
                + row_number() OVER (ORDER BY all_closed NULLS FIRST, product_id),
            product_id, product_name, category, brand, supplier, price,
            load_day, DATE '9999-12-31', true
        FROM accepted
        LEFT JOIN standing USING (product_id)
        WHERE step = (SELECT max(step) FROM compared) AND coalesce(all_closed, true)
    )
)
SELECT * EXCLUDE (step)
FROM states
WHERE step = (SELECT count(*) FROM batches) AND version_sk IS NOT NULL
