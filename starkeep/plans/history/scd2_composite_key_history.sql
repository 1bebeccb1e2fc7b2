WITH daily AS (
    SELECT l_partkey, l_suppkey, l_shipdate::DATE AS start_date, l_discount, l_tax
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l_partkey, l_suppkey, start_date
        ORDER BY l_shipdate DESC, l_orderkey DESC, l_linenumber DESC NULLS LAST,
            l_discount DESC NULLS LAST, l_tax DESC NULLS LAST
    ) = 1
),
opening AS (
    SELECT *
    FROM daily
    WINDOW days AS (PARTITION BY l_partkey, l_suppkey ORDER BY start_date)
    QUALIFY row_number() OVER days = 1
        OR l_discount IS DISTINCT FROM lag(l_discount) OVER days
        OR l_tax IS DISTINCT FROM lag(l_tax) OVER days
)
SELECT l_partkey, l_suppkey, start_date,
    coalesce(lead(start_date) OVER versions - 1, DATE '9999-12-31') AS end_date,
    lead(start_date) OVER versions IS NULL AS is_current,
    l_discount, l_tax
FROM opening
WINDOW versions AS (PARTITION BY l_partkey, l_suppkey ORDER BY start_date)
