-- Bronze rows with an invoice number whose declared item count or taxable amount disagrees with
-- their line items; line values are rounded half up to cents before they are summed.
WITH m AS (
  SELECT topic, "timestamp", "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
b AS (
  SELECT
    CASE WHEN json_type(d, '$.InvoiceNumber') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.InvoiceNumber' END AS InvoiceNumber,
    CASE WHEN json_type(d, '$.NumberOfItems') IN ('BIGINT','UBIGINT') THEN CAST(d->>'$.NumberOfItems' AS BIGINT) END AS NumberOfItems,
    CASE WHEN json_type(d, '$.TaxableAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TaxableAmount' AS DOUBLE) END AS TaxableAmount,
    CASE WHEN json_type(d, '$.InvoiceLineItems') = 'ARRAY' THEN from_json(d->'$.InvoiceLineItems', '["JSON"]') END AS items
  FROM m),
x AS (
  SELECT InvoiceNumber, NumberOfItems, CAST(coalesce(len(items), 0) AS INTEGER) AS n_lines, TaxableAmount,
         CAST(coalesce(list_sum(list_transform(items, lambda e:
              CASE WHEN json_type(e, '$.TotalValue') IN ('BIGINT','UBIGINT','DOUBLE')
                   THEN round(CAST(CAST(CAST(e->>'$.TotalValue' AS DOUBLE) AS VARCHAR) AS DECIMAL(38,10)), 2) END)), 0) AS DECIMAL(18,2)) AS line_total
  FROM b WHERE InvoiceNumber IS NOT NULL),
y AS (
  SELECT *, NumberOfItems IS NULL OR NumberOfItems <> n_lines AS count_mismatch,
         TaxableAmount IS NULL OR round(CAST(CAST(TaxableAmount AS VARCHAR) AS DECIMAL(38,10)), 2) <> line_total AS value_mismatch
  FROM x)
SELECT * FROM y WHERE count_mismatch OR value_mismatch
