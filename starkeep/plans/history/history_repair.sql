WITH followed AS (
    SELECT *,
        lead(start_date) OVER (
            PARTITION BY customer_id, start_date IS NULL ORDER BY start_date, customer_sk
        ) AS next_start,
        if(start_date IS NULL, end_date, coalesce(next_start, DATE '9999-12-31')) AS proper_end,
        start_date IS NOT NULL AND next_start IS NULL AS proper_flag
    FROM dim_customers
)
SELECT customer_sk, customer_id, full_name, city, email, start_date,
    proper_end AS end_date,
    proper_flag AS is_current,
    proper_end IS DISTINCT FROM f.end_date OR proper_flag IS DISTINCT FROM f.is_current AS repaired
FROM followed f
