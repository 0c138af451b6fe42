-- Pairs and impressions per campaign and frequency bucket.
WITH pairs AS (
  SELECT campaign_id, impressions,
         CASE WHEN impressions < 10 THEN CAST(impressions AS VARCHAR)
              WHEN impressions <= 19 THEN '10-19'
              WHEN impressions <= 49 THEN '20-49'
              ELSE '50+' END AS frequency
  FROM {{household_exposure_summary}} s WHERE impressions IS NOT NULL
)
SELECT campaign_id, frequency, COUNT(*) AS households,
       CAST(SUM(impressions) AS BIGINT) AS impressions
FROM pairs GROUP BY campaign_id, frequency
