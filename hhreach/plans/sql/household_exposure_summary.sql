-- Exposure dates and impressions per pair; repeated rows within a feed count once.
WITH feed_rows AS (
  SELECT DISTINCT * FROM impressions_display
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
    AND campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
    AND category_name IN ('HOT CEREAL L3', 'DOG TREATS')
  UNION ALL
  SELECT DISTINCT * FROM impressions_dsp
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
    AND campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
    AND category_name IN ('HOT CEREAL L3', 'DOG TREATS')
)
SELECT luid, campaign_id, MIN(event_date) AS first_date, MAX(event_date) AS last_date,
       COUNT(DISTINCT event_date) AS exposure_days,
       CAST(SUM(impression_count) AS BIGINT) AS impressions
FROM feed_rows GROUP BY luid, campaign_id
