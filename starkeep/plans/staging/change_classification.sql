WITH newest AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY customer_id) AS staged_rows
    FROM stg_customers
    WHERE customer_id IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_id)
),
staged AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) > 1 AS conflicting
    FROM newest
    QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
),
current_customers AS (
    SELECT *
    FROM dim_customers
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
),
compared AS (
    SELECT customer_id, customer_sk, conflicting,
        NOT conflicting AND customer_sk IS NOT NULL AS comparable,
        lower(rtrim(coalesce(d.full_name, ''), ' '))
            <> lower(rtrim(coalesce(s.full_name, ''), ' ')) AS new_name,
        lower(rtrim(coalesce(d.city, ''), ' '))
            <> lower(rtrim(coalesce(s.city, ''), ' ')) AS new_city,
        lower(rtrim(coalesce(d.email, ''), ' '))
            <> lower(rtrim(coalesce(s.email, ''), ' ')) AS new_email
    FROM staged s
    FULL JOIN current_customers d USING (customer_id)
)
SELECT customer_id, customer_sk,
    CASE
        WHEN conflicting IS NULL THEN 'absent'
        WHEN conflicting THEN 'conflict'
        WHEN customer_sk IS NULL THEN 'new'
        WHEN new_name OR new_city OR new_email THEN 'changed'
        ELSE 'unchanged'
    END AS change_class,
    if(comparable, new_name, NULL) AS name_changed,
    if(comparable, new_city, NULL) AS city_changed,
    if(comparable, new_email, NULL) AS email_changed
FROM compared
