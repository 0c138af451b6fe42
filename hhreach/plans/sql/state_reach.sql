-- Exposed and buying profiled households and their listed-campaign sales per state.
WITH exposed AS (
  SELECT DISTINCT luid FROM exposed_households e
), buyers AS (
  SELECT luid, SUM(attributed_amount) AS amount FROM attributed_sales a
  WHERE campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85') AND luid IS NOT NULL
  GROUP BY luid
), people AS (
  SELECT p.state_code, x.luid IS NOT NULL AS is_exposed, b.luid IS NOT NULL AS is_buyer, b.amount
  FROM household_profile p
  LEFT JOIN exposed x ON p.luid = x.luid
  LEFT JOIN buyers b ON p.luid = b.luid
  WHERE x.luid IS NOT NULL OR b.luid IS NOT NULL
)
SELECT state_code, COUNT(*) FILTER (WHERE is_exposed) AS exposed_hhs,
       COUNT(*) FILTER (WHERE is_buyer) AS buying_hhs,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS attributed_sales
FROM people GROUP BY state_code
