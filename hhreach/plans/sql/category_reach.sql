-- Households, campaigns and impressions per category over both feeds, all campaigns.
WITH feed_rows AS (
  SELECT luid, campaign_id, category_name, impression_count FROM impressions_display
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
  UNION ALL
  SELECT luid, campaign_id, category_name, impression_count FROM impressions_dsp
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
)
SELECT category_name, COUNT(DISTINCT luid) AS unique_hhs,
       COUNT(DISTINCT campaign_id) AS campaigns,
       CAST(SUM(impression_count) AS BIGINT) AS impressions
FROM feed_rows GROUP BY category_name
