-- Attributed sales per distinct advertiser/category path of each campaign name.
WITH paths AS (
  SELECT DISTINCT campaign_name, advertiser_name, division_L0, department_L1, category_L2,
         subcategory_L3
  FROM campaign_hierarchy_distinct h
)
SELECT p.advertiser_name, p.division_L0, p.department_L1, p.category_L2, p.subcategory_L3,
       CAST(SUM(a.attributed_amount) AS DECIMAL(28, 2)) AS attributed_sales,
       COUNT(DISTINCT a.luid) AS unique_hhs, COUNT(DISTINCT a.campaign_id) AS campaigns
FROM attributed_sales a
LEFT JOIN paths p ON a.campaign_name = p.campaign_name
GROUP BY 1, 2, 3, 4, 5
