-- Buyer rates of exposed and unexposed profiled households per segment, and their ratio.
WITH exposed AS (
  SELECT DISTINCT luid FROM exposed_households e
), buyers AS (
  SELECT DISTINCT luid FROM attributed_sales a
  WHERE campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85') AND luid IS NOT NULL
), counts AS (
  SELECT p.ranked, p.gender, p.income, p.education, p.state_code, p.age, p.marital_status,
         p.household_size, p.number_children,
         COUNT(e.luid) AS exposed_hhs,
         COUNT(CASE WHEN e.luid IS NOT NULL AND b.luid IS NOT NULL THEN 1 END) AS exposed_buyers,
         COUNT(CASE WHEN e.luid IS NULL THEN 1 END) AS unexposed_hhs,
         COUNT(CASE WHEN e.luid IS NULL AND b.luid IS NOT NULL THEN 1 END) AS unexposed_buyers
  FROM household_profile p
  LEFT JOIN exposed e ON p.luid = e.luid
  LEFT JOIN buyers b ON p.luid = b.luid
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
), rates AS (
  SELECT *,
         CASE WHEN exposed_hhs <> 0 THEN CAST(exposed_buyers AS DOUBLE) / exposed_hhs END AS exposed_rate,
         CASE WHEN unexposed_hhs <> 0 THEN CAST(unexposed_buyers AS DOUBLE) / unexposed_hhs END AS unexposed_rate
  FROM counts
)
SELECT *, CASE WHEN unexposed_rate <> 0 THEN exposed_rate / unexposed_rate END AS lift
FROM rates
