SELECT *,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY start_date NULLS FIRST, customer_sk
    ) AS version_no,
    row_number() OVER (
        ORDER BY customer_id, start_date NULLS FIRST, customer_sk
    ) AS listing_position
FROM dim_customers
ORDER BY listing_position
