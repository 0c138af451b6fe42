-- Matched credit rows per campaign, before summing, with their negative part.
SELECT m.campaign_id, COUNT(*) AS credits,
       COUNT(*) FILTER (WHERE t.attributed_amount < 0) AS negative_credits,
       CAST(SUM(t.attributed_amount) FILTER (WHERE t.attributed_amount < 0) AS DECIMAL(28, 2))
         AS negative_amount,
       CAST(SUM(t.attributed_amount) AS DECIMAL(28, 2)) AS net_amount
FROM attributed_transactions t
JOIN campaign_map m ON m.subcampaign_number = CAST(t.subcampaign_ref AS BIGINT)
WHERE t.attribution_strategy = 'fair_share_14d'
  AND t.transaction_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
GROUP BY m.campaign_id
