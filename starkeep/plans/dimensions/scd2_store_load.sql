-- Applies one batch per step: close the current versions that differ, then open what is missing.
WITH RECURSIVE batches AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS step
    FROM (SELECT DISTINCT loaded_at FROM stg_stores)
),
accepted AS (
    SELECT *, loaded_at::DATE AS load_day
    FROM (
        SELECT DISTINCT loaded_at, store_id, store_name, city
        FROM stg_stores
        WHERE store_id IS NOT NULL
    )
    JOIN batches USING (loaded_at)
    QUALIFY count(*) OVER (PARTITION BY store_id, loaded_at) = 1
        AND coalesce(length(store_name), 0) <= 100
        AND coalesce(length(city), 0) <= 100
),
states AS (
    SELECT 0::BIGINT AS step, store_sk, store_id, store_name, city,
        start_date, end_date, is_current
    FROM dim_stores
    UNION ALL (
        WITH compared AS (
            SELECT b.step, d.store_sk, d.store_id,
                d.store_name, d.city,
                d.start_date, d.end_date, d.is_current, s.load_day,
                coalesce(d.is_current AND s.store_id IS NOT NULL AND (
                    lower(rtrim(coalesce(d.store_name, ''), ' '))
                        <> lower(rtrim(coalesce(s.store_name, ''), ' '))
                    OR lower(rtrim(coalesce(d.city, ''), ' '))
                        <> lower(rtrim(coalesce(s.city, ''), ' '))
                ), false) AS closes
            FROM states d
            JOIN batches b ON b.step = d.step + 1
            LEFT JOIN accepted s ON s.step = b.step AND s.store_id = d.store_id
        ),
        standing AS (
            SELECT store_id, bool_and(closes) AS all_closed
            FROM compared
            WHERE is_current
            GROUP BY store_id
        )
        SELECT step, store_sk, store_id, store_name, city,
            start_date, if(closes, load_day, end_date), is_current AND NOT closes
        FROM compared
        UNION ALL
        SELECT step,
            (SELECT coalesce(max(store_sk), 0) FROM compared)
                + row_number() OVER (ORDER BY all_closed NULLS FIRST, store_id),
            store_id, store_name, city,
            load_day, DATE '9999-12-31', true
        FROM accepted
        LEFT JOIN standing USING (store_id)
        WHERE step = (SELECT max(step) FROM compared) AND coalesce(all_closed, true)
    )
)
SELECT * EXCLUDE (step)
FROM states
WHERE step = (SELECT count(*) FROM batches) AND store_sk IS NOT NULL
