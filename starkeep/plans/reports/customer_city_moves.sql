WITH steps AS (
    SELECT customer_id, start_date, lower(rtrim(coalesce(city, ''), ' ')) AS to_city,
        lag(to_city) OVER (PARTITION BY customer_id ORDER BY start_date, customer_sk) AS from_city
    FROM dim_customers
    WHERE start_date IS NOT NULL AND to_city <> ''
)
SELECT from_city, to_city, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    min(start_date) AS first_move, max(start_date) AS last_move
FROM steps
WHERE from_city <> to_city
GROUP BY from_city, to_city
