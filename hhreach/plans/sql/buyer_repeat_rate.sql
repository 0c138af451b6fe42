-- Listed-campaign buyers and those with credits in two or more calendar months.
WITH per_buyer AS (
  SELECT campaign_id, luid, COUNT(DISTINCT date_trunc('month', transaction_date)) AS months
  FROM {{_credits}} c
  WHERE campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85') AND luid IS NOT NULL AND luid <> 'N/A'
  GROUP BY 1, 2
)
SELECT campaign_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE months >= 2) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE months >= 2) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS repeat_rate
FROM per_buyer GROUP BY campaign_id
