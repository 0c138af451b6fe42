-- Whole days between the business date and the UTC date of arrival.
WITH arrivals AS (
  SELECT 'impressions_display' AS table_name, event_date AS day, loaded_at FROM impressions_display
  UNION ALL SELECT 'impressions_dsp', event_date, loaded_at FROM impressions_dsp
  UNION ALL SELECT 'attributed_transactions', transaction_date, loaded_at FROM attributed_transactions
), lags AS (
  SELECT table_name, day, date_diff('day', day, CAST(loaded_at AS DATE)) AS lag FROM arrivals WHERE day IS NULL OR loaded_at IS NOT NULL
)
SELECT table_name, CASE WHEN day IS NULL THEN 'no_date' WHEN lag < 2 THEN '0-1' WHEN lag < 8 THEN '2-7' WHEN lag < 31 THEN '8-30' ELSE '31+' END AS bucket,
       COUNT(*) AS rows, MAX(CASE WHEN day IS NOT NULL THEN lag END) AS max_lag_days
FROM lags GROUP BY ALL
