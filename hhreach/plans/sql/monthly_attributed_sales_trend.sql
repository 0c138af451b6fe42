-- Monthly credits of every strategy and date for the listed campaigns.
WITH credits AS (
  SELECT t.attribution_strategy, m.campaign_id, t.luid, t.attributed_amount,
         CAST(date_trunc('month', t.transaction_date) AS DATE) AS month
  FROM attributed_transactions t
  JOIN campaign_map m
    ON m.subcampaign_number = CASE WHEN regexp_matches(t.subcampaign_ref, '^\s*[+-]?[0-9]+\s*$')
      THEN TRY_CAST(regexp_replace(t.subcampaign_ref, '^\s+|\s+$', '', 'g') AS BIGINT) END
  WHERE m.campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
)
SELECT attribution_strategy, campaign_id, month,
       CAST(SUM(attributed_amount) AS DECIMAL(28, 2)) AS amount,
       COUNT(DISTINCT luid) AS buying_hhs, COUNT(*) AS credits
FROM credits GROUP BY 1, 2, 3
