-- Bronze rows are the topic's messages with the invoice JSON's top-level fields, typed as
-- Spark's permissive JSON reader types them; amounts are rounded half up to cents.
WITH m AS (
  SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
l AS (
  SELECT CASE WHEN json_type(d, '$.InvoiceNumber') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.InvoiceNumber' END AS InvoiceNumber,
         CASE WHEN json_type(d, '$.StoreID') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.StoreID' END AS StoreID,
         unnest(CAST(d->'$.InvoiceLineItems' AS JSON[])) AS e
  FROM m WHERE json_type(d, '$.InvoiceLineItems') = 'ARRAY'),
i AS (
  SELECT InvoiceNumber, StoreID,
         CASE WHEN json_type(e, '$.ItemCode') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN e->>'$.ItemCode' END AS ItemCode,
         CASE WHEN json_type(e, '$.ItemPrice') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(e->>'$.ItemPrice' AS DOUBLE) END AS ItemPrice,
         CASE WHEN json_type(e, '$.ItemQty') IN ('BIGINT','UBIGINT') THEN CAST(e->>'$.ItemQty' AS BIGINT) END AS ItemQty,
         CASE WHEN json_type(e, '$.TotalValue') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(e->>'$.TotalValue' AS DOUBLE) END AS TotalValue
  FROM l)
SELECT ItemCode, count(*) AS n_lines, count(DISTINCT InvoiceNumber) AS n_invoices,
       sum(ItemQty) AS total_qty,
       CAST(sum(round(CAST(CAST(TotalValue AS VARCHAR) AS DECIMAL(38,10)), 2)) AS DECIMAL(18,2)) AS total_value,
       min(ItemPrice) AS min_price, max(ItemPrice) AS max_price
FROM i GROUP BY 1
