SELECT loaded_at,
    count(*) AS staged_rows,
    count(*) - count(sale_date) AS undated_rows,
    count(*) FILTER (lag < 0) AS future_rows,
    quantile_disc(lag, 0.5) FILTER (lag >= 0) AS median_lag,
    quantile_disc(lag, 0.99) FILTER (lag >= 0) AS p99_lag,
    max(lag) FILTER (lag >= 0) AS max_lag,
    count(DISTINCT date_trunc('month', sale_date)) FILTER (lag >= 0) AS months_touched
FROM (SELECT *, (loaded_at::DATE - sale_date)::INTEGER AS lag FROM stg_sales)
GROUP BY loaded_at
