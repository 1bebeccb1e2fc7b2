WITH instants AS (
    SELECT *, lower(rtrim(coalesce(city, ''), ' ')) AS compared
    FROM customer_change_log
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
effective AS (
    SELECT *
    FROM instants
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY is_deleted
        OR lag(is_deleted, 1, true) OVER in_time
        OR compared <> lag(compared) OVER in_time
)
SELECT customer_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
    city, change_id
FROM effective
QUALIFY NOT is_deleted
