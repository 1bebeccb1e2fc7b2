-- Without sale_id, which is unique and above the stored ids, but has no fixed value.
WITH sales AS (
    SELECT o_custkey AS customer_id, l_partkey AS product_id, l_suppkey AS store_id,
        home.n_name AS customer_city, site.n_name AS store_city,
        o_orderdate::DATE AS sale_date,
        TRY_CAST(trunc(l_quantity) AS INTEGER) AS quantity,
        quantity * TRY_CAST(p_retailprice::VARCHAR AS DECIMAL(10, 2))::DECIMAL(25, 2) AS amount
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN part ON p_partkey = l_partkey
    JOIN supplier ON s_suppkey = l_suppkey
    LEFT JOIN nation home ON home.n_nationkey = c_nationkey
    LEFT JOIN nation site ON site.n_nationkey = s_nationkey
)
SELECT * EXCLUDE (amount),
    TRY_CAST(amount AS DECIMAL(10, 2)) AS total_amount
FROM sales
WHERE coalesce(abs(amount) < 100000000, true)
