-- Each message's amount as given, rounded half up to cents, and whether it fits decimal(10,2).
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
c AS (SELECT *, round(CAST(CAST(TotalAmount AS VARCHAR) AS DECIMAL(38,10)), 2) AS amt FROM b)
SELECT InvoiceNumber, TotalAmount, CAST(amt AS DECIMAL(18,2)) AS amount, abs(amt) < 100000000 AS fits_legacy FROM c
