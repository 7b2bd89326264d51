-- As the tumbling replay, with 15-minute windows starting every 5 minutes; lateness is judged
-- per (row, window).
WITH n AS (
  SELECT ingested_at,
         CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN trade_type = 'Buy' THEN trade_amount ELSE 0 END AS b,
         CASE WHEN trade_type = 'Sell' THEN trade_amount ELSE 0 END AS s
  FROM trade_rows),
wm AS (
  SELECT *, max(epoch(t)) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                EXCLUDE GROUP) - 1800 AS wm
  FROM n),
c AS (SELECT CAST(floor(epoch(t) / 300) * 300 AS BIGINT) - k * 300 AS st, b, s, wm
      FROM wm, range(0, 3) r(k) WHERE t IS NOT NULL)
SELECT make_timestamp(st * 1000000) AS "start", make_timestamp((st + 900) * 1000000) AS "end",
       CAST(sum(b) AS DECIMAL(22,2)) AS total_buy, CAST(sum(s) AS DECIMAL(22,2)) AS total_sell
FROM c
WHERE (wm IS NULL OR st + 900 > wm)
  AND st + 900 <= (SELECT max(epoch(t)) - 1800 FROM n)
GROUP BY 1, 2
