SELECT *, row_number() OVER (ORDER BY product_id) AS listing_position FROM dim_products
