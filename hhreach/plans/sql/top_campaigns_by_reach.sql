-- The twenty known campaigns with the most exposed households, ties at the cut kept.
WITH pairs AS (
  SELECT luid, campaign_id FROM impressions_display
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
  UNION
  SELECT luid, campaign_id FROM impressions_dsp
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
), reach AS (
  SELECT c.campaign_id, c.campaign_name, COUNT(*) AS exposed_hhs
  FROM pairs p JOIN campaigns c ON p.campaign_id = c.campaign_id
  GROUP BY c.campaign_id, c.campaign_name
), ranked_rows AS (
  SELECT *, RANK() OVER (ORDER BY exposed_hhs DESC) AS position FROM reach
)
SELECT position, campaign_id, campaign_name, exposed_hhs FROM ranked_rows WHERE position <= 20
