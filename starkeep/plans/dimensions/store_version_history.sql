SELECT *,
    row_number() OVER (
        PARTITION BY store_id ORDER BY start_date NULLS FIRST, store_sk
    ) AS version_no,
    row_number() OVER (
        ORDER BY store_id, start_date NULLS FIRST, store_sk
    ) AS listing_position
FROM dim_stores
ORDER BY listing_position
