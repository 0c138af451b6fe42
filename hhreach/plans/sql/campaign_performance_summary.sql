-- Reach, buyers, their overlap and sales per known campaign, all categories.
WITH exposed AS (
  SELECT luid, campaign_id FROM impressions_display
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
  UNION
  SELECT luid, campaign_id FROM impressions_dsp
  WHERE event_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND luid <> 'N/A'
), sales AS (
  SELECT * FROM attributed_sales a
), buyers AS (
  SELECT DISTINCT campaign_id, luid FROM sales WHERE luid IS NOT NULL AND luid <> 'N/A'
), per AS (
  SELECT c.campaign_id, c.campaign_name,
         (SELECT COUNT(*) FROM exposed e WHERE e.campaign_id = c.campaign_id) AS exposed_hhs,
         (SELECT COUNT(*) FROM buyers b WHERE b.campaign_id = c.campaign_id) AS buying_hhs,
         (SELECT COUNT(*) FROM exposed e JOIN buyers b
            ON e.luid = b.luid AND e.campaign_id = b.campaign_id
          WHERE e.campaign_id = c.campaign_id) AS exposed_buying_hhs,
         (SELECT SUM(attributed_amount) FROM sales s WHERE s.campaign_id = c.campaign_id) AS amount,
         (SELECT COUNT(*) FROM sales s WHERE s.campaign_id = c.campaign_id) AS sales_rows
  FROM campaigns c
)
SELECT campaign_id, campaign_name, exposed_hhs, buying_hhs, exposed_buying_hhs,
       CAST(amount AS DECIMAL(28, 2)) AS attributed_sales,
       CASE WHEN exposed_hhs > 0 THEN CAST(amount AS DOUBLE) / CAST(exposed_hhs AS DOUBLE) END
         AS sales_per_exposed_hh
FROM per WHERE exposed_hhs > 0 OR sales_rows > 0
