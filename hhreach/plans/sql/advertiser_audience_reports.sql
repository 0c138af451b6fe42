-- Exposed households, buyers and sales of each advertiser, counted apart and then joined.
WITH links AS (
  SELECT DISTINCT c.campaign_id, c.campaign_name, h.advertiser_name
  FROM campaigns c JOIN campaign_hierarchy h ON c.campaign_name = h.campaign_name
  WHERE h.advertiser_name IS NOT NULL
), seen AS (
  SELECT luid, campaign_id FROM impressions_display WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
  UNION SELECT luid, campaign_id FROM impressions_dsp WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
), exposed AS (
  SELECT l.advertiser_name, p.ranked, p.gender, p.income, p.education, p.state_code, p.age, p.marital_status,
         p.household_size, p.number_children, COUNT(DISTINCT p.luid) AS exposed_hhs
  FROM seen s JOIN links l USING (campaign_id) JOIN household_profile p ON s.luid = p.luid
  GROUP BY ALL
), sold AS (
  SELECT l.advertiser_name, p.ranked, p.gender, p.income, p.education, p.state_code, p.age, p.marital_status,
         p.household_size, p.number_children, COUNT(DISTINCT a.luid) AS buying_hhs, SUM(a.attributed_amount) AS attributed_sales
  FROM attributed_sales a JOIN links l ON a.campaign_id = l.campaign_id LEFT JOIN household_profile p ON a.luid = p.luid
  GROUP BY ALL
)
SELECT advertiser_name, ranked, gender, income, education, state_code, age, marital_status, household_size, number_children,
       CAST(COALESCE(SUM(exposed_hhs), 0) AS BIGINT) AS exposed_hhs, CAST(COALESCE(SUM(buying_hhs), 0) AS BIGINT) AS buying_hhs,
       CAST(SUM(attributed_sales) AS DECIMAL(28, 2)) AS attributed_sales
FROM (SELECT * FROM exposed UNION ALL BY NAME SELECT * FROM sold)
GROUP BY ALL
