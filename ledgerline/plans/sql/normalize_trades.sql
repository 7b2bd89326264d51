SELECT trade_date, broker_code,
       CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS created_time,
       CAST(CASE WHEN trade_type = 'Buy' THEN trade_amount ELSE 0 END AS DECIMAL(12,2)) AS buy_amount,
       CAST(CASE WHEN trade_type = 'Sell' THEN trade_amount ELSE 0 END AS DECIMAL(12,2)) AS sell_amount
FROM trade_rows
