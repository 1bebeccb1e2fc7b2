SELECT * FROM dim_product_history WHERE is_current
