-- Applies one batch per step: close the current versions that differ, then open what is missing.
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
        AND coalesce(length(city), 0) <= 100
        AND coalesce(length(email), 0) <= 100
),
states AS (
    SELECT 0::BIGINT AS step, customer_sk, customer_id, full_name, city, email,
        start_date, end_date, is_current
    FROM dim_customers
    UNION ALL (
        WITH compared AS (
            SELECT b.step, d.customer_sk, d.customer_id,
                d.full_name, d.city, d.email,
                d.start_date, d.end_date, d.is_current, s.load_day,
                coalesce(d.is_current AND s.customer_id IS NOT NULL AND (
                    lower(rtrim(coalesce(d.full_name, ''), ' '))
                        <> lower(rtrim(coalesce(s.full_name, ''), ' '))
                    OR lower(rtrim(coalesce(d.city, ''), ' '))
                        <> lower(rtrim(coalesce(s.city, ''), ' '))
                    OR lower(rtrim(coalesce(d.email, ''), ' '))
                        <> lower(rtrim(coalesce(s.email, ''), ' '))
                ), false) AS closes
            FROM states d
            JOIN batches b ON b.step = d.step + 1
            LEFT JOIN accepted s ON s.step = b.step AND s.customer_id = d.customer_id
        ),
        standing AS (
            SELECT customer_id, bool_and(closes) AS all_closed
            FROM compared
            WHERE is_current
            GROUP BY customer_id
        )
        SELECT step, customer_sk, customer_id, full_name, city, email,
            start_date, if(closes, load_day, end_date), is_current AND NOT closes
        FROM compared
        UNION ALL
        SELECT step,
            (SELECT coalesce(max(customer_sk), 0) FROM compared)
                + row_number() OVER (ORDER BY all_closed NULLS FIRST, customer_id),
            customer_id, full_name, city, email,
            load_day, DATE '9999-12-31', true
        FROM accepted
        LEFT JOIN standing USING (customer_id)
        WHERE step = (SELECT max(step) FROM compared) AND coalesce(all_closed, true)
    )
)
SELECT * EXCLUDE (step)
FROM states
WHERE step = (SELECT count(*) FROM batches) AND customer_sk IS NOT NULL
