SELECT column_name, key_value, count(*) AS estimated_rows
FROM fact_sales
UNPIVOT (key_value FOR column_name IN (customer_sk, product_id, store_sk))
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM fact_sales)
