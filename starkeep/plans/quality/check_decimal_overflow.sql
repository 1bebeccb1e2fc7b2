WITH prices AS (
    SELECT *,
        trim(regexp_replace(split(raw_text, ',')[-1], '^"(.*)"$', '\1', 's'), ' ') AS price_text
    FROM landed_lines
    WHERE feed = 'products' AND contains(raw_text, ',')
)
SELECT 'price' AS column_name, loaded_at, file_name, line_no, price_text,
    NULL::BIGINT AS product_id, NULL::INTEGER AS quantity, NULL::DECIMAL(21, 2) AS amount
FROM prices
WHERE price_text SIMILAR TO '-?0*([1-9][0-9]{8,}(\.[0-9]+)?|99999999\.99[5-9][0-9]*)'
UNION ALL
SELECT 'total_amount', loaded_at, NULL, NULL, NULL, product_id, quantity,
    (quantity * price::DECIMAL(25, 2))::DECIMAL(21, 2) AS amount
FROM stg_sales
JOIN dim_products USING (product_id)
WHERE abs(amount) >= 100000000
