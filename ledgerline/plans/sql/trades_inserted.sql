-- After both inserts the stream over the landing table has seen every trade once.
SELECT trade_date, broker_code, created_time, trade_type, trade_amount, ingested_at FROM trade_rows
