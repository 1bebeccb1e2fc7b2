-- Applies one batch per step: overwrite the members that differ, then insert the unknown ones.
WITH RECURSIVE batches AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS step
    FROM (SELECT DISTINCT loaded_at FROM stg_products)
),
accepted AS (
    SELECT *, loaded_at::DATE AS load_day
    FROM (
        SELECT DISTINCT loaded_at, product_id, product_name, category, price, supplier
        FROM stg_products
        WHERE product_id IS NOT NULL
    )
    JOIN batches USING (loaded_at)
    QUALIFY count(*) OVER (PARTITION BY product_id, loaded_at) = 1
),
states AS (
    SELECT 0::BIGINT AS step, product_id, product_sk, product_name, category, price, supplier,
        created_at, modified_at, NULL::VARCHAR AS action_taken, price AS old_price
    FROM dim_products
    UNION ALL (
        WITH compared AS (
            SELECT d.* REPLACE (b.step AS step), s AS staged,
                s.product_id IS NOT NULL AND (
                    lower(rtrim(coalesce(d.product_name, ''), ' '))
                        <> lower(rtrim(coalesce(s.product_name, ''), ' '))
                    OR lower(rtrim(coalesce(d.category, ''), ' '))
                        <> lower(rtrim(coalesce(s.category, ''), ' '))
                    OR coalesce(d.price, 0) <> coalesce(s.price, 0)
                    OR lower(rtrim(coalesce(d.supplier, ''), ' '))
                        <> lower(rtrim(coalesce(s.supplier, ''), ' '))
                ) AS changed
            FROM states d
            JOIN batches b ON b.step = d.step + 1
            LEFT JOIN accepted s ON s.step = b.step AND s.product_id = d.product_id
        )
        SELECT step, product_id, product_sk,
            if(changed, staged.product_name, product_name),
            if(changed, staged.category, category),
            if(changed, staged.price, price),
            if(changed, staged.supplier, supplier),
            created_at, if(changed, staged.loaded_at, modified_at),
            if(changed, 'UPDATE', NULL), price
        FROM compared
        UNION ALL
        SELECT step, product_id,
            (SELECT coalesce(max(product_sk), 0) FROM compared)
                + row_number() OVER (ORDER BY product_id),
            product_name, category, price, supplier, loaded_at, loaded_at, 'INSERT', NULL
        FROM accepted
        ANTI JOIN compared USING (product_id)
        WHERE step = (SELECT max(step) FROM compared)
    )
)
SELECT modified_at AS loaded_at, product_id, action_taken, old_price, price AS new_price
FROM states
WHERE action_taken IS NOT NULL
