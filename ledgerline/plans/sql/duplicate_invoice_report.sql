-- Invoice numbers held by more than one message, with the number of distinct payloads, the time
-- range and whether their non-NULL amounts differ.
WITH m AS (
  SELECT topic, "timestamp", "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
b AS (
  SELECT "timestamp", value,
    CASE WHEN json_type(d, '$.InvoiceNumber') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.InvoiceNumber' END AS InvoiceNumber,
    CASE WHEN json_type(d, '$.TotalAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TotalAmount' AS DOUBLE) END AS TotalAmount
  FROM m)
SELECT InvoiceNumber, count(*) AS n_messages, count(DISTINCT value) AS n_distinct_values,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(DISTINCT TotalAmount) > 1 AS amounts_differ
FROM b WHERE InvoiceNumber IS NOT NULL GROUP BY 1 HAVING count(*) > 1
