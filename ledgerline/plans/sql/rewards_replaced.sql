-- The rewards table after the replacing upsert: each card group's exact totals over all
-- messages are written over every target row of its card (NULL matches NULL, and a NULL total
-- overwrites); other target rows stay; new cards are added. Rounded once at the end.
WITH m AS (
  SELECT topic, "timestamp", "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
b AS (
  SELECT
    CASE WHEN json_type(d, '$.InvoiceNumber') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.InvoiceNumber' END AS InvoiceNumber,
    CASE WHEN json_type(d, '$.CustomerCardNo') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.CustomerCardNo' END AS CustomerCardNo,
    CASE WHEN json_type(d, '$.TotalAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TotalAmount' AS DOUBLE) END AS TotalAmount
  FROM m),
c AS (SELECT *, round(CAST(CAST(TotalAmount AS VARCHAR) AS DECIMAL(38,10)), 2) AS amt FROM b),
g AS (SELECT CustomerCardNo, sum(amt) AS amount, sum(amt * 0.02) AS rewards FROM c GROUP BY 1),
t AS (SELECT CustomerCardNo, total_amount, total_rewards FROM reward_balances),
u AS (
  SELECT t.CustomerCardNo,
         CASE WHEN g.present THEN g.amount ELSE t.total_amount END AS a,
         CASE WHEN g.present THEN g.rewards ELSE t.total_rewards END AS r
  FROM t LEFT JOIN (SELECT *, true AS present FROM g) g ON t.CustomerCardNo IS NOT DISTINCT FROM g.CustomerCardNo
  UNION ALL
  SELECT g.CustomerCardNo, g.amount, g.rewards FROM g
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.CustomerCardNo IS NOT DISTINCT FROM g.CustomerCardNo))
SELECT CustomerCardNo, CAST(round(a, 2) AS DECIMAL(18,2)) AS total_amount, CAST(round(r, 2) AS DECIMAL(18,2)) AS total_rewards
FROM u
