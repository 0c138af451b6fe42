-- Exposed profiled households per segment and the share of them that bought.
WITH audience AS (
  SELECT p.* FROM household_profile p
  WHERE p.luid IN (SELECT luid FROM exposed_households e)
), buyers AS (
  SELECT DISTINCT luid FROM attributed_sales a
  WHERE campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85') AND luid IS NOT NULL
)
SELECT x.ranked, x.gender, x.income, x.education, x.state_code, x.age, x.marital_status,
       x.household_size, x.number_children,
       COUNT(*) AS exposed_hhs, COUNT(b.luid) AS buying_hhs,
       CAST(COUNT(b.luid) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS buyer_rate
FROM audience x LEFT JOIN buyers b ON x.luid = b.luid
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
