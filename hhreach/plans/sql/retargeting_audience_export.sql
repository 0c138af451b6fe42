-- Exposed households of the band, less everyone who bought.
SELECT p.luid, COUNT(*) AS campaigns, p.gender, p.age
FROM household_profile p JOIN exposed_households e ON e.luid = p.luid
WHERE p.income = 'High' AND p.luid NOT IN (
  SELECT luid FROM attributed_sales WHERE luid IS NOT NULL AND campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85'))
GROUP BY p.luid, p.gender, p.age
