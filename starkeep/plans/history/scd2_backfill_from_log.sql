WITH daily AS (
    SELECT *, changed_at::DATE AS start_date,
        [
            lower(rtrim(coalesce(full_name, ''), ' ')),
            lower(rtrim(coalesce(city, ''), ' ')),
            lower(rtrim(coalesce(email, ''), ' '))
        ] AS state
    FROM customer_change_log
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
effective AS (
    SELECT *
    FROM daily
    WINDOW days AS (PARTITION BY customer_id ORDER BY start_date)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER days OR state <> lag(state) OVER days
),
ended AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start
    FROM effective
)
SELECT row_number() OVER (ORDER BY customer_id, start_date) AS customer_sk,
    customer_id, full_name, city, email, start_date,
    coalesce(next_start, DATE '9999-12-31') AS end_date,
    next_start IS NULL AS is_current,
    change_id
FROM ended
WHERE NOT is_deleted
