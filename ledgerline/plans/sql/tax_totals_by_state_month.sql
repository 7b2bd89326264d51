-- Bronze rows are the topic's messages with the invoice JSON's top-level fields, typed as
-- Spark's permissive JSON reader types them; amounts are rounded half up to cents.
WITH m AS (
  SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
a AS (
  SELECT CASE WHEN json_type(d, '$.DeliveryAddress') = 'OBJECT' THEN d->'$.DeliveryAddress' END AS addr,
         CASE WHEN json_type(d, '$.CreatedTime') IN ('BIGINT','UBIGINT') THEN CAST(d->>'$.CreatedTime' AS BIGINT) END AS CreatedTime,
         round(CAST(CAST(CASE WHEN json_type(d, '$.TaxableAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TaxableAmount' AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 2) AS taxable,
         round(CAST(CAST(CASE WHEN json_type(d, '$.CGST') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.CGST' AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 2) AS cgst,
         round(CAST(CAST(CASE WHEN json_type(d, '$.SGST') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.SGST' AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 2) AS sgst,
         round(CAST(CAST(CASE WHEN json_type(d, '$.CESS') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.CESS' AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 2) AS cess
  FROM m)
SELECT upper(regexp_replace(CASE WHEN json_type(addr, '$.State') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN addr->>'$.State' END, '^\s+|\s+$', '', 'g')) AS state,
       strftime(date '1970-01-01' + CAST(floor(CreatedTime / 86400000) AS INTEGER), '%Y-%m') AS month,
       CAST(coalesce(sum(taxable), 0) AS DECIMAL(18,2)) AS taxable,
       CAST(coalesce(sum(cgst), 0) AS DECIMAL(18,2)) AS cgst,
       CAST(coalesce(sum(sgst), 0) AS DECIMAL(18,2)) AS sgst,
       CAST(coalesce(sum(cess), 0) AS DECIMAL(18,2)) AS cess
FROM a WHERE CreatedTime IS NOT NULL GROUP BY 1, 2
