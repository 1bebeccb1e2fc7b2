WITH days AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS day
    FROM dim_product_history
),
daily AS (
    SELECT product_id, day, price
    FROM days
    JOIN dim_product_history ON day BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY product_id, day ORDER BY start_date DESC, version_sk DESC
    ) = 1
)
SELECT product_id, date_trunc('quarter', day)::DATE AS quarter_start,
    count(*) AS priced_days, sum(price)::DOUBLE / count(*) AS avg_price,
    min(price) AS min_price, max(price) AS max_price
FROM daily
WHERE price IS NOT NULL
GROUP BY product_id, quarter_start
