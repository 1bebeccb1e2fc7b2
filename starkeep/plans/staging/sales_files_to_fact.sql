WITH split AS (
    SELECT *,
        list_transform(split(raw_text, ','), lambda field: nullif(trim(field, ' '), '')) AS fields
    FROM landed_lines
    WHERE feed = 'sales'
        AND raw_text NOT IN ('', 'customer_id,product_id,store_id,sale_date,quantity')
),
typed AS (
    SELECT *,
        if(fields[1] SIMILAR TO '-?[0-9]+', TRY_CAST(fields[1] AS BIGINT), NULL) AS customer,
        if(fields[2] SIMILAR TO '-?[0-9]+', TRY_CAST(fields[2] AS BIGINT), NULL) AS product,
        if(fields[3] SIMILAR TO '-?[0-9]+', TRY_CAST(fields[3] AS BIGINT), NULL) AS store,
        CASE
            WHEN fields[4] SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                AND fields[4] NOT LIKE '0000%'
            THEN TRY_CAST(fields[4][:10] AS DATE)
        END AS sold_on,
        if(fields[5] SIMILAR TO '-?[0-9]+', TRY_CAST(fields[5] AS INTEGER), NULL) AS units,
        len(fields) = 5 AND list_count(fields)
            = list_count([customer, product, store, year(sold_on), units]) AS good
    FROM split
),
judged AS (
    SELECT file_name, good, units * price::DECIMAL(25, 2) AS amount,
        coalesce(
            good AND product_sk IS NOT NULL
            AND customer IN (SELECT customer_id FROM dim_customers WHERE is_current)
            AND store IN (SELECT store_id FROM dim_stores WHERE is_current)
            AND coalesce(abs(amount) < 100000000, true),
            false
        ) AS loaded
    FROM typed
    LEFT JOIN dim_products ON product = product_id
)
SELECT file_name,
    count(*) FILTER (NOT good) AS bad_lines,
    count(*) FILTER (good AND NOT loaded) AS rejected_rows,
    count(*) FILTER (loaded) AS fact_rows,
    coalesce(sum(amount) FILTER (loaded), 0)::DECIMAL(20, 2) AS total_amount
FROM (SELECT DISTINCT file_name FROM landed_lines WHERE feed = 'sales')
LEFT JOIN judged USING (file_name)
GROUP BY file_name
