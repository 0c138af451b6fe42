-- New and cumulative households per campaign and qualifying day.
WITH feed_rows AS (
  SELECT luid, campaign_id, event_date FROM impressions_display
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
    AND campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
    AND category_name IN ('HOT CEREAL L3', 'DOG TREATS')
  UNION ALL
  SELECT luid, campaign_id, event_date FROM impressions_dsp
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
    AND campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
    AND category_name IN ('HOT CEREAL L3', 'DOG TREATS')
), firsts AS (
  SELECT luid, campaign_id, MIN(event_date) AS first_date FROM feed_rows GROUP BY 1, 2
), days AS (
  SELECT DISTINCT campaign_id, event_date FROM feed_rows
)
SELECT d.campaign_id, d.event_date,
       COUNT(*) FILTER (WHERE f.first_date = d.event_date) AS new_hhs,
       COUNT(f.luid) AS cumulative_hhs
FROM days d
LEFT JOIN firsts f ON f.campaign_id = d.campaign_id AND f.first_date <= d.event_date
GROUP BY 1, 2
