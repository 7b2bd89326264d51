WITH o AS (
  SELECT topic, "partition", "offset", "timestamp", key,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ts
  FROM invoice_messages)
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE "timestamp" < before_ts) AS out_of_order
FROM o GROUP BY 1, 2
