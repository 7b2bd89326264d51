-- Trade rows with at least one reason the window summaries skip them or count them as zero;
-- reasons sorted, all input columns copied.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM trade_rows),
r AS (
  SELECT trade_date, broker_code, created_time, trade_type, trade_amount, ingested_at,
         list_sort(list_filter([
           CASE WHEN ts IS NULL THEN 'bad_time' END,
           CASE WHEN trade_type IS NULL OR trade_type NOT IN ('Buy', 'Sell') THEN 'bad_type' END,
           CASE WHEN ts IS NOT NULL AND (trade_date IS NULL OR trade_date <> strftime(ts, '%Y-%m-%d')) THEN 'date_mismatch' END,
           CASE WHEN trade_amount IS NULL THEN 'no_amount' END], lambda x: x IS NOT NULL)) AS reasons
  FROM t)
SELECT * FROM r WHERE len(reasons) > 0
