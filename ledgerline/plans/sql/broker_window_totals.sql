WITH n AS (
  SELECT broker_code,
         CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN trade_type = 'Buy' THEN trade_amount ELSE 0 END AS b,
         CASE WHEN trade_type = 'Sell' THEN trade_amount ELSE 0 END AS s
  FROM trade_rows)
SELECT broker_code,
       make_timestamp(CAST(floor(epoch(t) / 900) * 900 AS BIGINT) * 1000000) AS "start",
       make_timestamp(CAST(floor(epoch(t) / 900) * 900 + 900 AS BIGINT) * 1000000) AS "end",
       CAST(sum(b) AS DECIMAL(22,2)) AS total_buy, CAST(sum(s) AS DECIMAL(22,2)) AS total_sell,
       count(*) AS n_trades
FROM n WHERE t IS NOT NULL GROUP BY 1, 2, 3
