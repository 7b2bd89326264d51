-- Each trade's amount on the side its type names exactly, 0 on the other.
SELECT broker_code, trade_type, trade_amount,
       CAST(CASE WHEN trade_type = 'Buy' THEN trade_amount ELSE 0 END AS DECIMAL(12,2)) AS buy_amount,
       CAST(CASE WHEN trade_type = 'Sell' THEN trade_amount ELSE 0 END AS DECIMAL(12,2)) AS sell_amount
FROM trade_rows
