-- Bronze rows are the topic's messages with the invoice JSON's top-level fields, typed as
-- Spark's permissive JSON reader types them; amounts are rounded half up to cents.
WITH m AS (
  SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
a AS (SELECT CASE WHEN json_type(d, '$.DeliveryAddress') = 'OBJECT' THEN d->'$.DeliveryAddress' END AS addr, round(CAST(CAST(CASE WHEN json_type(d, '$.TotalAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TotalAmount' AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 2) AS amt FROM m)
SELECT upper(regexp_replace(CASE WHEN json_type(addr, '$.State') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN addr->>'$.State' END, '^\s+|\s+$', '', 'g')) AS State,
       upper(regexp_replace(CASE WHEN json_type(addr, '$.City') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN addr->>'$.City' END, '^\s+|\s+$', '', 'g')) AS City,
       count(*) AS n_invoices,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS total_amount
FROM a WHERE addr IS NOT NULL GROUP BY 1, 2
