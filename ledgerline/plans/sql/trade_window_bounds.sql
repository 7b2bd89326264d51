-- Each trade with a readable time, once per 15-minute window sliding by 5 minutes that holds it.
WITH n AS (
  SELECT broker_code, ingested_at,
         CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS t,
         CAST(CASE WHEN trade_type = 'Buy' THEN trade_amount ELSE 0 END AS DECIMAL(12,2)) AS b,
         CAST(CASE WHEN trade_type = 'Sell' THEN trade_amount ELSE 0 END AS DECIMAL(12,2)) AS s
  FROM trade_rows),
w AS (SELECT *, CAST(floor(epoch(t) / 300) * 300 AS BIGINT) + 300 + k * 300 AS en
      FROM n, range(0, 3) r(k) WHERE t IS NOT NULL)
SELECT broker_code, t AS created_time, ingested_at, make_timestamp((en - 900) * 1000000) AS "start",
       make_timestamp(en * 1000000) AS "end", b AS buy_amount, s AS sell_amount
FROM w
