-- Row count of each input table.
SELECT 'invoice_messages' AS table_name, count(*) AS "rows" FROM invoice_messages
UNION ALL SELECT 'invoice_jsonl', count(*) FROM invoice_jsonl
UNION ALL SELECT 'reward_balances', count(*) FROM reward_balances
UNION ALL SELECT 'trade_rows', count(*) FROM trade_rows
