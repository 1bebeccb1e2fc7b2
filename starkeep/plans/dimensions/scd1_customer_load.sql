-- Applies one batch per step: overwrite the members that differ, then insert the unknown ones.
WITH RECURSIVE batches AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS step
    FROM (SELECT DISTINCT loaded_at FROM stg_customers)
),
accepted AS (
    SELECT *, loaded_at::DATE AS load_day
    FROM (
        SELECT DISTINCT loaded_at, customer_id, full_name, city, email
        FROM stg_customers
        WHERE customer_id IS NOT NULL
    )
    JOIN batches USING (loaded_at)
    QUALIFY count(*) OVER (PARTITION BY customer_id, loaded_at) = 1
        AND coalesce(length(full_name), 0) <= 100
        AND coalesce(length(city), 0) <= 50
        AND coalesce(length(email), 0) <= 100
),
states AS (
    -- A row of nulls keeps the recursion going while the dimension is empty.
    SELECT 0::BIGINT AS step, NULL::BIGINT AS customer_id, NULL::BIGINT AS customer_sk,
        NULL::VARCHAR AS full_name, NULL::VARCHAR AS city, NULL::VARCHAR AS email,
        NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS modified_at,
        NULL::VARCHAR AS action_taken
    UNION ALL (
        WITH compared AS (
            SELECT d.* REPLACE (b.step AS step), s AS staged,
                s.customer_id IS NOT NULL AND (
                    lower(rtrim(coalesce(d.full_name, ''), ' '))
                        <> lower(rtrim(coalesce(s.full_name, ''), ' '))
                    OR lower(rtrim(coalesce(d.city, ''), ' '))
                        <> lower(rtrim(coalesce(s.city, ''), ' '))
                    OR lower(rtrim(coalesce(d.email, ''), ' '))
                        <> lower(rtrim(coalesce(s.email, ''), ' '))
                ) AS changed
            FROM states d
            JOIN batches b ON b.step = d.step + 1
            LEFT JOIN accepted s ON s.step = b.step AND s.customer_id = d.customer_id
        )
        SELECT step, customer_id, customer_sk,
            if(changed, staged.full_name, full_name),
            if(changed, staged.city, city),
            if(changed, staged.email, email),
            created_at, if(changed, staged.loaded_at, modified_at),
            if(changed, 'UPDATE', NULL)
        FROM compared
        UNION ALL
        SELECT step, customer_id,
            (SELECT coalesce(max(customer_sk), 0) FROM compared)
                + row_number() OVER (ORDER BY customer_id),
            full_name, city, email, loaded_at, loaded_at, 'INSERT'
        FROM accepted
        ANTI JOIN compared USING (customer_id)
        WHERE step = (SELECT max(step) FROM compared)
    )
)
SELECT * EXCLUDE (step, action_taken)
FROM states
WHERE step = (SELECT count(*) FROM batches) AND customer_id IS NOT NULL
