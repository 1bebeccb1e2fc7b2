WITH month_ends AS (
    SELECT DISTINCT
        last_day(unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY)))
            AS month_end
    FROM dim_customers
),
residents AS (
    SELECT month_end, customer_id, lower(rtrim(coalesce(city, ''), ' ')) AS city
    FROM month_ends
    JOIN dim_customers ON start_date <= month_end AND month_end < end_date
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month_end ORDER BY start_date DESC, customer_sk DESC
    ) = 1
)
SELECT r.month_end, r.city, count(*) AS customers,
    count(*) FILTER (r.city IS DISTINCT FROM earlier.city) AS joined
FROM residents r
LEFT JOIN residents earlier
    ON earlier.customer_id = r.customer_id AND last_day(earlier.month_end + 1) = r.month_end
GROUP BY r.month_end, r.city
