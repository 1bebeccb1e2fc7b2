WITH versions (table_name, business_id, sk, start_date, end_date, is_current, due) AS (
    SELECT 'dim_customers', customer_id, customer_sk, start_date, end_date, is_current, end_date
    FROM dim_customers
    UNION ALL
    SELECT 'dim_stores', store_id, store_sk, start_date, end_date, is_current, end_date
    FROM dim_stores
    UNION ALL
    SELECT 'dim_product_history', product_id, version_sk, start_date, end_date, is_current,
        end_date + 1
    FROM dim_product_history
),
followed AS (
    SELECT *,
        start_date IS NOT NULL AND end_date IS NOT NULL AS dated,
        lead(start_date) OVER (
            PARTITION BY table_name, business_id, dated ORDER BY start_date, sk
        ) AS next_start
    FROM versions
)
SELECT table_name, business_id,
    count(*) AS versions,
    count(*) FILTER (is_current) AS current_versions,
    count(*) FILTER (NOT dated OR is_current IS NULL) AS incomplete_versions,
    count(*) FILTER (
        is_current AND end_date <> DATE '9999-12-31'
        OR NOT is_current AND end_date = DATE '9999-12-31'
    ) AS flag_conflicts,
    count(*) FILTER (dated AND next_start < due) AS overlap_count,
    count(*) FILTER (dated AND next_start > due) AS gap_count
FROM followed
GROUP BY table_name, business_id
HAVING current_versions <> 1 OR incomplete_versions + flag_conflicts + overlap_count + gap_count > 0
