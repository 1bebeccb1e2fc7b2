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
)
SELECT file_name,
    if(good, customer, NULL) AS customer_id,
    if(good, product, NULL) AS product_id,
    if(good, store, NULL) AS store_id,
    if(good, sold_on, NULL) AS sale_date,
    if(good, units, NULL) AS quantity,
    loaded_at,
    if(good, NULL, raw_text) AS rejected_text
FROM typed
