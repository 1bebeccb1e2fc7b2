SELECT customer_id, customer_sk, full_name, city, email, start_date, end_date
FROM dim_customers
WHERE start_date <= DATE '2024-12-31' AND end_date > DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_sk DESC) = 1
