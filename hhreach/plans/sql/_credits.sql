-- Credit rows of the standard strategy and window matched to current
-- sub-campaigns, before summing; a tied number repeats its credits.
SELECT m.campaign_id, m.campaign_name, t.luid, t.sales_channel, t.itemset_priority,
       t.attributed_amount, t.transaction_date
FROM attributed_transactions t
JOIN campaign_map m ON m.subcampaign_number = CAST(t.subcampaign_ref AS BIGINT)
WHERE t.attribution_strategy = 'fair_share_14d'
  AND t.transaction_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
