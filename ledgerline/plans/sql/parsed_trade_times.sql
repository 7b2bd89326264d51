-- Each trade's time text and its parse: NULL unless exactly 'yyyy-MM-dd HH:mm:ss' and a real time.
SELECT broker_code, created_time AS created_text,
       CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS created_time
FROM trade_rows
