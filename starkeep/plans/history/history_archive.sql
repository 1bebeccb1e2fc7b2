SELECT *,
    if(
        NOT is_current
            AND end_date < DATE '2025-01-01'
            AND NOT EXISTS (FROM fact_sales f WHERE f.customer_sk = d.customer_sk),
        'archive',
        'live'
    ) AS stored_in
FROM dim_customers d
