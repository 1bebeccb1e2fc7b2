WITH recent AS (SELECT customer_sk FROM dim_customers WHERE start_date > DATE '2025-03-31'),
closed AS (SELECT store_sk FROM dim_stores WHERE NOT is_current),
all_ids AS (
    SELECT product_id, count(*) AS copies
    FROM (SELECT product_id FROM dim_products UNION ALL SELECT product_id FROM stg_products)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
counts AS (
    SELECT
        (SELECT count(*) FROM dim_customers) AS customers,
        (SELECT count(*) FROM dim_stores) AS stores,
        (SELECT count(*) FROM dim_products) AS products,
        (SELECT count(*) FROM fact_sales) AS facts,
        (SELECT count(*) FROM fact_sales SEMI JOIN recent USING (customer_sk)) AS recent_facts,
        (SELECT count(*) FROM recent ANTI JOIN fact_sales USING (customer_sk)) AS unused,
        (SELECT count(*) FROM fact_sales SEMI JOIN closed USING (store_sk)) AS closed_facts,
        (SELECT count(*) FROM closed) AS closed_stores,
        (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS null_ids,
        (SELECT count(*) FROM all_ids WHERE copies > 1) AS repeats,
        (SELECT count(*) FROM all_ids) AS ids,
        (SELECT count(product_id) FROM stg_sales ANTI JOIN all_ids USING (product_id)) AS unknown,
        (SELECT count(*) FROM stg_sales) AS sales
),
figures AS (SELECT *, if(null_ids + repeats > 0, products, ids) AS products_after_raw FROM counts)
SELECT change_no, null_keys, repeated_keys, new_orphans,
    if(null_keys + repeated_keys + new_orphans > 0, 'refused', 'committed') AS outcome,
    table_rows
FROM figures, (
    VALUES
        (1, 0, 0, recent_facts, if(recent_facts > 0, customers, customers - unused)),
        (2, 0, 0, 0, customers - unused),
        (3, 0, 0, closed_facts, if(closed_facts > 0, stores, stores - closed_stores)),
        (4, null_ids, repeats, 0, products_after_raw),
        (5, ids - products_after_raw, 0, 0, products_after_raw),
        (6, 0, 0, 0, ids),
        (7, 0, 0, unknown, if(unknown > 0, facts, facts + sales))
) AS changes(change_no, null_keys, repeated_keys, new_orphans, table_rows)
