SELECT *, count(*) AS times_sent FROM stg_stores GROUP BY ALL
