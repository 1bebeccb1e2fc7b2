WITH newest AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY customer_id) AS staged_rows
    FROM stg_customers
    WHERE customer_id IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_id)
)
SELECT *, count(*) OVER (PARTITION BY customer_id) > 1 AS had_conflict
FROM newest
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY full_name DESC NULLS LAST, city DESC NULLS LAST, email DESC NULLS LAST
) = 1
