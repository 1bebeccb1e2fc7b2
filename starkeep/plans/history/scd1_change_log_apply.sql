WITH current_customers AS (
    SELECT *
    FROM dim_customers
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
),
last_changes AS (
    SELECT *
    FROM customer_change_log
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
applied AS (
    SELECT l.*
    FROM last_changes l
    LEFT JOIN current_customers c USING (customer_id)
    WHERE c.start_date IS NULL OR l.changed_at::DATE >= c.start_date
)
SELECT customer_id, full_name, city, email, change_id FROM applied WHERE NOT is_deleted
UNION ALL
SELECT customer_id, full_name, city, email, NULL
FROM current_customers
ANTI JOIN applied USING (customer_id)
