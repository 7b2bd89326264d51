-- Messages whose UTF-8 key differs from the payload's top-level string StoreID (NULL equals
-- only NULL), with the reason.
WITH m AS (
  SELECT topic, "timestamp", "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS d
  FROM invoice_messages),
k AS (
  SELECT "partition", "offset", decode(key) AS key_text, d IS NOT NULL AS is_object,
         CASE WHEN json_type(d, '$.StoreID') = 'VARCHAR' THEN d->>'$.StoreID' END AS payload_store
  FROM m JOIN invoice_messages USING ("partition", "offset", topic))
SELECT "partition", "offset", key_text, payload_store,
       CASE WHEN NOT is_object THEN 'no_payload' WHEN key_text IS NULL THEN 'key_missing'
            WHEN payload_store IS NULL THEN 'store_missing' ELSE 'mismatch' END AS reason
FROM k WHERE key_text IS DISTINCT FROM payload_store
