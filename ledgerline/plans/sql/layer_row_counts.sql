-- Rows per layer: topic, bronze (one row per message), line items (sum of the item array sizes),
-- card groups (NULL is one), and the additive rewards table (target rows plus new cards).
WITH m AS (
  SELECT topic, "timestamp", "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
b AS (
  SELECT
    CASE WHEN json_type(d, '$.CustomerCardNo') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.CustomerCardNo' END AS CustomerCardNo,
    CASE WHEN json_type(d, '$.InvoiceLineItems') = 'ARRAY' THEN from_json(d->'$.InvoiceLineItems', '["JSON"]') END AS items
  FROM m),
cards AS (SELECT DISTINCT CustomerCardNo FROM b)
SELECT 'messages' AS layer, count(*) AS "rows" FROM invoice_messages
UNION ALL SELECT 'bronze', count(*) FROM invoice_messages
UNION ALL SELECT 'line_items', CAST(coalesce(sum(len(items)), 0) AS BIGINT) FROM b
UNION ALL SELECT 'cards', count(*) FROM cards
UNION ALL SELECT 'rewards', (SELECT count(*) FROM reward_balances) + count(*) FROM cards c
  WHERE NOT EXISTS (SELECT 1 FROM reward_balances t WHERE t.CustomerCardNo IS NOT DISTINCT FROM c.CustomerCardNo)
