-- Bronze rows as in the hourly report, each with the watermark it arrived under: the largest
-- event time of messages with an earlier message time, minus 30 minutes (NULL for the first
-- arrivals and for messages with no time). A row counts in each of its four one-hour windows
-- (starting every 15 minutes) that ends after that watermark; a window is written when it ends
-- at or before the final watermark.
WITH m AS (
  SELECT "timestamp" AS ts,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
b AS (
  SELECT ts,
         CASE WHEN json_type(d, '$.StoreID') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') THEN d->>'$.StoreID' END AS StoreID,
         CASE WHEN json_type(d, '$.CreatedTime') IN ('BIGINT','UBIGINT') THEN CAST(d->>'$.CreatedTime' AS BIGINT) END AS ct,
         round(CAST(CAST(CASE WHEN json_type(d, '$.TotalAmount') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(d->>'$.TotalAmount' AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 2) AS amt
  FROM m),
wm AS (
  SELECT *, CASE WHEN ts IS NOT NULL THEN
                max(ct) OVER (ORDER BY ts NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                              EXCLUDE GROUP) - 1800000 END AS wm
  FROM b),
c AS (SELECT StoreID, CAST(floor(ct / 900000) AS BIGINT) * 900000 - k * 900000 AS st, amt, wm
      FROM wm, range(0, 4) r(k) WHERE ct IS NOT NULL)
SELECT StoreID, make_timestamp(st * 1000) AS "start", make_timestamp((st + 3600000) * 1000) AS "end",
       count(*) AS n_invoices, CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS total_amount
FROM c
WHERE (wm IS NULL OR st + 3600000 > wm)
  AND st + 3600000 <= (SELECT max(ct) - 1800000 FROM b)
GROUP BY 1, 2, 3
