SELECT trade_date, broker_code, created_time, trade_type, trade_amount,
       count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM trade_rows GROUP BY ALL HAVING count(*) > 1
