WITH last_changes AS (
    SELECT *
    FROM customer_change_log
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
marked AS (
    SELECT *, customer_id IN (SELECT customer_id FROM last_changes WHERE is_deleted) AS erased
    FROM dim_customers
)
SELECT * REPLACE (if(erased, NULL, full_name) AS full_name, if(erased, NULL, email) AS email)
FROM marked
