-- Reach sets joined with themselves by household.
WITH seen AS (
  SELECT luid, campaign_id FROM impressions_display WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
  UNION SELECT luid, campaign_id FROM impressions_dsp WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
), reach AS (
  SELECT luid, campaign_id, COUNT(*) OVER (PARTITION BY campaign_id) AS hhs
  FROM seen WHERE luid <> 'N/A' AND campaign_id IS NOT NULL
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.hhs AS hhs_a, b.hhs AS hhs_b, COUNT(*) AS shared_hhs,
       COUNT(*) / (a.hhs + b.hhs - COUNT(*)) AS jaccard
FROM reach a JOIN reach b ON a.luid = b.luid AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.hhs, b.hhs
