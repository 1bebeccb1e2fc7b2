WITH monthly AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month,
        count(DISTINCT store_sk) AS versions_used, coalesce(sum(total_amount), 0) AS revenue
    FROM fact_sales
    JOIN dim_stores USING (store_sk)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT store_id, store_name AS latest_store_name
    FROM dim_stores
    QUALIFY row_number() OVER (
        PARTITION BY store_id ORDER BY start_date DESC NULLS LAST, store_sk DESC
    ) = 1
)
SELECT m.store_id, m.sale_month, latest_store_name, m.versions_used, m.revenue,
    sum(m.revenue) OVER (PARTITION BY m.store_id ORDER BY m.sale_month) AS running_revenue,
    earlier.revenue AS revenue_year_before
FROM monthly m
JOIN latest ON latest.store_id = m.store_id
LEFT JOIN monthly earlier
    ON earlier.store_id = m.store_id AND earlier.sale_month + INTERVAL 1 YEAR = m.sale_month
