-- Exposed pairs, buyers among them and their sales per campaign and frequency bucket.
WITH pairs AS (
  SELECT luid, campaign_id,
         CASE WHEN impressions < 10 THEN CAST(impressions AS VARCHAR)
              WHEN impressions <= 19 THEN '10-19'
              WHEN impressions <= 49 THEN '20-49'
              ELSE '50+' END AS frequency
  FROM {{household_exposure_summary}} s WHERE impressions IS NOT NULL
), pair_sales AS (
  SELECT campaign_id, luid, SUM(attributed_amount) AS amount
  FROM attributed_sales a WHERE luid IS NOT NULL
  GROUP BY campaign_id, luid
), counts AS (
  SELECT p.campaign_id, p.frequency, COUNT(*) AS households,
         COUNT(b.luid) AS buying_hhs,
         CAST(SUM(b.amount) AS DECIMAL(28, 2)) AS attributed_sales
  FROM pairs p LEFT JOIN pair_sales b ON p.campaign_id = b.campaign_id AND p.luid = b.luid
  GROUP BY p.campaign_id, p.frequency
)
SELECT campaign_id, frequency, households, buying_hhs,
       CAST(buying_hhs AS DOUBLE) / households AS buyer_rate, attributed_sales
FROM counts
