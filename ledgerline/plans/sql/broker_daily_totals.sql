SELECT trade_date, broker_code,
       CAST(sum(CASE WHEN trade_type = 'Buy' THEN trade_amount ELSE 0 END) AS DECIMAL(22,2)) AS total_buy,
       CAST(sum(CASE WHEN trade_type = 'Sell' THEN trade_amount ELSE 0 END) AS DECIMAL(22,2)) AS total_sell,
       count(*) AS n_trades
FROM trade_rows GROUP BY 1, 2
