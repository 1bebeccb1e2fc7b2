WITH current_customers AS (
    SELECT *
    FROM dim_customers
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
)
SELECT loaded_at,
    count(*) AS staged_rows,
    count(*) FILTER (customer_sk IS NULL) / count(*) AS new_share,
    count(customer_sk) FILTER (
        lower(rtrim(coalesce(d.full_name, ''), ' '))
            <> lower(rtrim(coalesce(s.full_name, ''), ' '))
        OR lower(rtrim(coalesce(d.city, ''), ' '))
            <> lower(rtrim(coalesce(s.city, ''), ' '))
        OR lower(rtrim(coalesce(d.email, ''), ' '))
            <> lower(rtrim(coalesce(s.email, ''), ' '))
    ) / count(*) AS changed_share
FROM stg_customers s
LEFT JOIN current_customers d USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY loaded_at
