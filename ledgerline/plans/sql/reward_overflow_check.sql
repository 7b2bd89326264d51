-- Rows of the additive rewards table whose totals reach 100,000,000.00 in absolute value.
WITH r AS (
  WITH m AS (
    SELECT topic, "timestamp", "partition", "offset",
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN CAST(decode(value) AS JSON) END AS d
    FROM invoice_messages),
  b AS (
    SELECT topic, "timestamp",
      CASE WHEN json_type(d, '$.InvoiceNumber') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.InvoiceNumber' END AS InvoiceNumber,
      CASE WHEN json_type(d, '$.CreatedTime') IN ('BIGINT','UBIGINT') THEN CAST(d->>'$.CreatedTime' AS BIGINT) END AS CreatedTime,
      CASE WHEN json_type(d, '$.StoreID') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.StoreID' END AS StoreID,
      CASE WHEN json_type(d, '$.PosID') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.PosID' END AS PosID,
      CASE WHEN json_type(d, '$.CashierID') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.CashierID' END AS CashierID,
      CASE WHEN json_type(d, '$.CustomerCardNo') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.CustomerCardNo' END AS CustomerCardNo,
      CASE WHEN json_type(d, '$.PaymentMethod') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.PaymentMethod' END AS PaymentMethod,
      CASE WHEN json_type(d, '$.TotalAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TotalAmount' AS DOUBLE) END AS TotalAmount,
      CASE WHEN json_type(d, '$.CGST') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.CGST' AS DOUBLE) END AS CGST,
      CASE WHEN json_type(d, '$.SGST') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.SGST' AS DOUBLE) END AS SGST,
      CASE WHEN json_type(d, '$.CESS') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.CESS' AS DOUBLE) END AS CESS
    FROM m),
  c AS (SELECT *, round(CAST(CAST(TotalAmount AS VARCHAR) AS DECIMAL(38,10)), 2) AS amt FROM b),
  g AS (SELECT CustomerCardNo, sum(amt) AS amount, sum(amt * 0.02) AS rewards FROM c GROUP BY 1),
  t AS (SELECT CustomerCardNo, total_amount, total_rewards FROM reward_balances),
  u AS (
    SELECT t.CustomerCardNo,
           CASE WHEN g.present THEN
                CASE WHEN t.total_amount IS NULL AND g.amount IS NULL THEN NULL
                     ELSE coalesce(CAST(t.total_amount AS DECIMAL(38,10)), 0) + coalesce(g.amount, 0) END
                ELSE t.total_amount END AS a,
           CASE WHEN g.present THEN
                CASE WHEN t.total_rewards IS NULL AND g.rewards IS NULL THEN NULL
                     ELSE coalesce(CAST(t.total_rewards AS DECIMAL(38,10)), 0) + coalesce(g.rewards, 0) END
                ELSE t.total_rewards END AS r
    FROM t LEFT JOIN (SELECT *, true AS present FROM g) g ON t.CustomerCardNo IS NOT DISTINCT FROM g.CustomerCardNo
    UNION ALL
    SELECT g.CustomerCardNo, g.amount, g.rewards FROM g
    WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.CustomerCardNo IS NOT DISTINCT FROM g.CustomerCardNo))
  SELECT CustomerCardNo, CAST(round(a, 2) AS DECIMAL(18,2)) AS total_amount, CAST(round(r, 2) AS DECIMAL(18,2)) AS total_rewards
  FROM u
)
SELECT * FROM r WHERE abs(total_amount) >= 100000000 OR abs(total_rewards) >= 100000000
