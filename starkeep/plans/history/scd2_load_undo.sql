WITH remaining AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY product_id ORDER BY start_date DESC NULLS LAST, version_sk DESC
        ) = 1
            AND start_date IS NOT NULL
            AND coalesce(end_date >= DATE '2025-03-31' AND end_date <> DATE '9999-12-31', false)
            AS reopened
    FROM dim_product_history
    WHERE start_date IS NULL OR start_date <= DATE '2025-03-31'
)
SELECT * REPLACE (
    if(reopened, DATE '9999-12-31', end_date) AS end_date,
    if(reopened, true, is_current) AS is_current
)
FROM remaining
