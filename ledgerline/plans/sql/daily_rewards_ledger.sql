-- Per card and UTC sale day: the day's amount and the running balance over the card's days on
-- top of the card's existing reward_balances total.
WITH m AS (
  SELECT topic, "timestamp", "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
b AS (
  SELECT
    CASE WHEN json_type(d, '$.CustomerCardNo') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.CustomerCardNo' END AS CustomerCardNo,
    CASE WHEN json_type(d, '$.CreatedTime') IN ('BIGINT','UBIGINT') THEN CAST(d->>'$.CreatedTime' AS BIGINT) END AS CreatedTime,
    CASE WHEN json_type(d, '$.TotalAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TotalAmount' AS DOUBLE) END AS TotalAmount
  FROM m),
days AS (
  SELECT CustomerCardNo, date '1970-01-01' + CAST(floor(CreatedTime / 86400000) AS INTEGER) AS sale_date,
         CAST(coalesce(sum(round(CAST(CAST(TotalAmount AS VARCHAR) AS DECIMAL(38,10)), 2)), 0) AS DECIMAL(18,2)) AS day_amount
  FROM b WHERE CreatedTime IS NOT NULL GROUP BY 1, 2),
o AS (SELECT CustomerCardNo, coalesce(sum(total_amount), 0) AS opening FROM reward_balances GROUP BY 1)
SELECT d.CustomerCardNo, d.sale_date, d.day_amount,
       CAST(coalesce(o.opening, 0) + sum(d.day_amount) OVER (PARTITION BY d.CustomerCardNo ORDER BY d.sale_date) AS DECIMAL(18,2)) AS balance
FROM days d LEFT JOIN o ON d.CustomerCardNo IS NOT DISTINCT FROM o.CustomerCardNo
