WITH compared AS (
    SELECT *,
        [
            lower(rtrim(coalesce(full_name, ''), ' ')),
            lower(rtrim(coalesce(city, ''), ' ')),
            lower(rtrim(coalesce(email, ''), ' '))
        ] AS state,
        row_number() OVER versions AS place,
        coalesce(
            start_date <= lag(end_date) OVER versions AND state = lag(state) OVER versions, false
        ) AS continues,
        (SELECT count(*) FROM fact_sales f WHERE f.customer_sk = d.customer_sk) AS facts
    FROM dim_customers d
    WINDOW versions AS (PARTITION BY customer_id ORDER BY start_date NULLS FIRST, customer_sk)
),
runs AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY customer_id ORDER BY place) AS run
    FROM compared
)
SELECT customer_sk, customer_id, full_name, city, email, start_date,
    last_value(end_date) OVER members AS end_date,
    last_value(is_current) OVER members AS is_current,
    count(*) OVER members AS merged_versions,
    (sum(facts) OVER members)::BIGINT AS fact_rows
FROM runs
WINDOW members AS (
    PARTITION BY customer_id, run ORDER BY place
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY NOT continues
