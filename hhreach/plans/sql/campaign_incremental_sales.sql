-- Every campaign against every household, exposed or not.
WITH seen AS (
  SELECT luid, campaign_id FROM impressions_display WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
  UNION SELECT luid, campaign_id FROM impressions_dsp WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
), sales AS (
  SELECT campaign_id, luid, SUM(attributed_amount) AS amount FROM attributed_sales GROUP BY ALL
), households AS (
  SELECT c.campaign_id, p.income, p.age, s.luid IS NOT NULL AS exposed, CAST(COALESCE(a.amount, 0) AS DOUBLE) AS amount
  FROM campaigns c CROSS JOIN household_profile p
  LEFT JOIN seen s ON s.campaign_id = c.campaign_id AND s.luid = p.luid
  LEFT JOIN sales a ON a.campaign_id = c.campaign_id AND a.luid = p.luid
), strata AS (
  SELECT campaign_id, COUNT(*) FILTER (WHERE exposed) AS n, COUNT(*) FILTER (WHERE NOT exposed) AS m,
         SUM(amount) FILTER (WHERE exposed) AS sold, AVG(amount) FILTER (WHERE NOT exposed) AS usual, VAR_SAMP(amount) AS v
  FROM households GROUP BY campaign_id, income, age
)
SELECT campaign_id, CAST(SUM(n) AS BIGINT) AS exposed_hhs, CAST(SUM(sold) AS DECIMAL(28, 2)) AS exposed_sales,
       SUM(n * usual) AS expected_sales, SUM(sold) - SUM(n * usual) AS incremental_sales,
       SQRT(SUM(n * n * v * (1.0 / n + 1.0 / m))) AS std_error
FROM strata WHERE n > 0 AND m > 0 GROUP BY campaign_id
