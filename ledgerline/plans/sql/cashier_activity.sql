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
c AS (
  SELECT *,
    round(CAST(CAST(TotalAmount AS VARCHAR) AS DECIMAL(38,10)), 2) AS amt,
    round(CAST(CAST(CGST AS VARCHAR) AS DECIMAL(38,10)), 2) AS cgst_c,
    round(CAST(CAST(SGST AS VARCHAR) AS DECIMAL(38,10)), 2) AS sgst_c,
    round(CAST(CAST(CESS AS VARCHAR) AS DECIMAL(38,10)), 2) AS cess_c,
    date '1970-01-01' + CAST(floor(CreatedTime / 86400000) AS INTEGER) AS sale_date
  FROM b)
SELECT StoreID, PosID, CashierID, count(*) AS n_invoices,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS total_amount,
       make_timestamp(min(CreatedTime) * 1000) AS first_sale, make_timestamp(max(CreatedTime) * 1000) AS last_sale
FROM c GROUP BY 1, 2, 3
