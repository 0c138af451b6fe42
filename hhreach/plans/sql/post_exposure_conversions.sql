-- Exposed pairs and the credits dated within 14 days after the first exposure.
WITH firsts AS (
  SELECT luid, campaign_id, first_date FROM {{household_exposure_summary}} s
), converting AS (
  SELECT c.campaign_id, c.luid, c.attributed_amount
  FROM {{_credits}} c
  JOIN firsts f ON c.luid = f.luid AND c.campaign_id = f.campaign_id
  WHERE c.transaction_date BETWEEN f.first_date AND CAST(f.first_date + INTERVAL 14 DAY AS DATE)
), exposed AS (
  SELECT campaign_id, COUNT(*) AS exposed_hhs FROM firsts GROUP BY 1
), converted AS (
  SELECT campaign_id, COUNT(DISTINCT luid) AS converted_hhs,
         SUM(attributed_amount) AS converted_sales
  FROM converting GROUP BY 1
)
SELECT e.campaign_id, e.exposed_hhs, COALESCE(c.converted_hhs, 0) AS converted_hhs,
       CAST(c.converted_sales AS DECIMAL(28, 2)) AS converted_sales
FROM exposed e LEFT JOIN converted c ON e.campaign_id = c.campaign_id
