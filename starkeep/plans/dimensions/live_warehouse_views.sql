WITH batches AS (SELECT loaded_at FROM stg_customers UNION SELECT loaded_at FROM stg_products),
rows_of_both AS (
    SELECT 'customer' AS role, customer_id AS id, [full_name, city, email] AS texts,
        [100, 100, 100] AS widths, NULL::DECIMAL(10, 2) AS price, loaded_at, is_current
    FROM (SELECT * FROM dim_customers UNION ALL BY NAME SELECT DISTINCT * FROM stg_customers)
    UNION ALL
    SELECT 'product', product_id, [product_name, category, brand], [100, 50, 50], price,
        loaded_at, is_current
    FROM (
        SELECT * FROM dim_product_history
        UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (supplier) FROM stg_products
    )
),
states AS (
    SELECT *, list_append(
        list_transform(texts, lambda text: lower(rtrim(coalesce(text, ''), ' '))),
        coalesce(price::VARCHAR, '')
    ) AS state
    FROM rows_of_both
),
accepted AS (
    SELECT *
    FROM states
    WHERE loaded_at IS NOT NULL AND id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY role, id, loaded_at) = 1
        AND NOT coalesce(length(texts[1]) > widths[1], false)
        AND NOT coalesce(length(texts[2]) > widths[2], false)
        AND NOT coalesce(length(texts[3]) > widths[3], false)
),
versions AS (
    SELECT role, id, state, price, loaded_at AS opened_at, is_current IS TRUE AS was_current
    FROM states
    WHERE loaded_at IS NULL
    UNION ALL
    SELECT role, id, state, price, loaded_at, true
    FROM (
        SELECT *, lag(state) OVER (PARTITION BY role, id ORDER BY loaded_at) AS earlier
        FROM accepted
    ) a
    WHERE coalesce(state != earlier, NOT EXISTS (
        SELECT 1 FROM states s
        WHERE s.is_current AND s.role = a.role AND s.id = a.id AND s.state = a.state
    ))
),
spans AS (
    SELECT *, (
        SELECT min(loaded_at) FROM accepted a
        WHERE a.role = v.role AND a.id = v.id AND a.state != v.state
            AND coalesce(a.loaded_at > v.opened_at, true)
    ) AS closed_at
    FROM versions v
),
seen AS (
    SELECT *, was_current AND coalesce(closed_at > loaded_at, true) AS active
    FROM batches
    LEFT JOIN spans ON coalesce(opened_at <= loaded_at, true)
),
staged AS (
    SELECT loaded_at, count(*) AS all_rows, count(nullif(trim(category, ' '), '')) AS categorised
    FROM stg_products
    GROUP BY loaded_at
)
SELECT loaded_at,
    count(*) FILTER (role = 'customer') AS customer_versions,
    count(*) FILTER (role = 'customer' AND NOT active) AS historical_versions,
    count(*) FILTER (role = 'product' AND active) AS active_versions,
    coalesce(sum(price) FILTER (active), 0)::DECIMAL(20, 2) AS active_price_sum,
    coalesce(max(all_rows), 0) AS staged_rows,
    coalesce(max(all_rows - categorised), 0) AS uncategorised_rows
FROM seen
LEFT JOIN staged USING (loaded_at)
GROUP BY loaded_at
