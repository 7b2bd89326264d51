-- Bronze rows are the topic's messages with the invoice JSON's top-level fields, typed as
-- Spark's permissive JSON reader types them; amounts are rounded half up to cents.
WITH m AS (
  SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
b AS (
  SELECT CASE WHEN json_type(d, '$.StoreID') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.StoreID' END AS StoreID,
         CASE WHEN json_type(d, '$.CreatedTime') IN ('BIGINT','UBIGINT') THEN CAST(d->>'$.CreatedTime' AS BIGINT) END AS CreatedTime,
         round(CAST(CAST(CASE WHEN json_type(d, '$.TotalAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TotalAmount' AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 2) AS amt
  FROM m)
SELECT StoreID,
       make_timestamp(CAST(floor(CreatedTime / 3600000) AS BIGINT) * 3600000000) AS start,
       make_timestamp((CAST(floor(CreatedTime / 3600000) AS BIGINT) + 1) * 3600000000) AS "end",
       count(*) AS n_invoices,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS total_amount
FROM b WHERE CreatedTime IS NOT NULL GROUP BY 1, 2, 3
