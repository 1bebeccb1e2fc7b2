WITH conflicts AS (
    SELECT customer_id, loaded_at, true AS conflicting
    FROM (SELECT DISTINCT * FROM stg_customers)
    GROUP BY customer_id, loaded_at
    HAVING count(*) > 1
)
SELECT s.*,
    CASE
        WHEN customer_id IS NULL THEN 'null_key'
        WHEN conflicting THEN 'conflicting_rows'
        WHEN greatest(length(full_name), length(city), length(email)) > 100 THEN 'over_long_text'
    END AS reason
FROM stg_customers s
LEFT JOIN conflicts USING (customer_id, loaded_at)
WHERE reason IS NOT NULL
