SELECT *, if(is_current, 'Current', 'Historical') AS status FROM dim_customers
