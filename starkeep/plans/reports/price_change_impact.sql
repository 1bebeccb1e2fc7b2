WITH changes AS (
    SELECT version_sk, product_id, start_date AS change_date,
        lag(price) OVER versions AS old_price, price AS new_price
    FROM dim_product_history
    WHERE start_date IS NOT NULL
    WINDOW versions AS (PARTITION BY product_id ORDER BY start_date, version_sk)
    QUALIFY row_number() OVER versions > 1 AND old_price IS DISTINCT FROM new_price
)
SELECT *,
    (
        SELECT coalesce(sum(quantity), 0)::BIGINT
        FROM fact_sales f
        WHERE f.product_id = c.product_id AND sale_date BETWEEN change_date - 28 AND change_date - 1
    ) AS units_before,
    (
        SELECT coalesce(sum(quantity), 0)::BIGINT
        FROM fact_sales f
        WHERE f.product_id = c.product_id AND sale_date BETWEEN change_date AND change_date + 27
    ) AS units_after
FROM changes c
