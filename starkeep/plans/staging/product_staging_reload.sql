WITH split AS (
    SELECT loaded_at,
        list_transform(
            regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM landed_lines
    WHERE feed = 'products' AND regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),){6}')
)
SELECT TRY_CAST(trim(fields[1], ' ') AS BIGINT) AS product_id,
    fields[2] AS product_name, fields[3] AS category, fields[4] AS brand, fields[5] AS supplier,
    TRY_CAST(trim(fields[6], ' ') AS DECIMAL(10, 2)) AS price,
    loaded_at
FROM split
WHERE regexp_full_match(fields[1], ' *-?[0-9]+ *') AND product_id IS NOT NULL
    AND (
        fields[6] IS NULL
        OR regexp_full_match(fields[6], ' *-?[0-9]+(\.[0-9]+)? *') AND price IS NOT NULL
    )
    AND coalesce(greatest(length(product_name), length(supplier)), 0) <= 100
    AND coalesce(greatest(length(category), length(brand)), 0) <= 50
