WITH current_customers AS (
    SELECT *
    FROM dim_customers
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
),
sales AS (
    SELECT total_amount,
        unnest([true, false]) AS as_was,
        unnest([v.city, if(c.customer_sk IS NULL, v.city, c.city)]) AS raw_city
    FROM fact_sales f
    JOIN dim_customers v ON v.customer_sk = f.customer_sk
    LEFT JOIN current_customers c ON c.customer_id = v.customer_id
)
SELECT lower(rtrim(coalesce(raw_city, ''), ' ')) AS city,
    count(*) FILTER (as_was) AS sales_as_was,
    count(*) FILTER (NOT as_was) AS sales_as_is,
    coalesce(sum(total_amount) FILTER (as_was), 0)::DECIMAL(20, 2) AS revenue_as_was,
    coalesce(sum(total_amount) FILTER (NOT as_was), 0)::DECIMAL(20, 2) AS revenue_as_is
FROM sales
GROUP BY city
