WITH changes AS (
    SELECT customer_id, full_name, city, email, changed_at::DATE AS start_date, change_id
    FROM customer_change_log
    WHERE NOT is_deleted
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
affected AS (
    SELECT * FROM dim_customers SEMI JOIN changes USING (customer_id) WHERE start_date IS NOT NULL
),
entries AS (
    SELECT *,
        [
            lower(rtrim(coalesce(full_name, ''), ' ')),
            lower(rtrim(coalesce(city, ''), ' ')),
            lower(rtrim(coalesce(email, ''), ' '))
        ] AS state,
        row_number() OVER in_order AS place
    FROM (FROM affected UNION ALL BY NAME FROM changes)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, customer_sk NULLS LAST)
    QUALIFY change_id IS NULL OR state IS DISTINCT FROM lag(state) OVER in_order
)
SELECT
    coalesce(
        customer_sk,
        (SELECT coalesce(max(customer_sk), 0) FROM dim_customers)
            + count(change_id) OVER (ORDER BY customer_id, place)
    ) AS customer_sk,
    customer_id, full_name, city, email, start_date,
    lead(start_date, 1, DATE '9999-12-31') OVER in_order AS end_date,
    lead(start_date) OVER in_order IS NULL AS is_current,
    change_id
FROM entries
WINDOW in_order AS (PARTITION BY customer_id ORDER BY place)
UNION ALL
SELECT *, NULL FROM dim_customers ANTI JOIN affected USING (customer_sk)
