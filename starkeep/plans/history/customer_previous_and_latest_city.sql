WITH numbered AS (
    SELECT *, lower(rtrim(coalesce(city, ''), ' ')) AS compared,
        row_number() OVER (
            PARTITION BY customer_id ORDER BY start_date NULLS FIRST, customer_sk
        ) AS place
    FROM dim_customers
),
latest AS (
    SELECT * FROM numbered QUALIFY place = max(place) OVER (PARTITION BY customer_id)
)
SELECT v.customer_sk, v.customer_id, v.city,
    p.customer_sk AS previous_sk, p.city AS previous_city, latest.city AS latest_city
FROM numbered v
JOIN latest ON latest.customer_id = v.customer_id
LEFT JOIN numbered p
    ON p.customer_id = v.customer_id AND p.place < v.place AND p.compared <> v.compared
QUALIFY row_number() OVER (PARTITION BY v.customer_sk ORDER BY p.place DESC) = 1
