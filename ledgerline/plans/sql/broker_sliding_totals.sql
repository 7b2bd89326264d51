WITH n AS (
  SELECT broker_code,
         CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN trade_type = 'Buy' THEN trade_amount ELSE 0 END AS b,
         CASE WHEN trade_type = 'Sell' THEN trade_amount ELSE 0 END AS s
  FROM trade_rows),
w AS (SELECT broker_code, CAST(floor(epoch(t) / 300) * 300 AS BIGINT) - k * 300 AS st, b, s
      FROM n, range(0, 3) r(k) WHERE t IS NOT NULL)
SELECT broker_code, make_timestamp(st * 1000000) AS "start", make_timestamp((st + 900) * 1000000) AS "end",
       CAST(sum(b) AS DECIMAL(22,2)) AS total_buy, CAST(sum(s) AS DECIMAL(22,2)) AS total_sell,
       count(*) AS n_trades
FROM w GROUP BY 1, 2, 3
