-- Trailing-year credits of the strategy whose parsed reference has no current
-- sub-campaign; unparseable and NULL references form the NULL group.
WITH credits AS (
  SELECT CASE WHEN regexp_matches(subcampaign_ref, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_replace(subcampaign_ref, '^\s+|\s+$', '', 'g') AS BIGINT)
         END AS ref, attributed_amount
  FROM attributed_transactions
  WHERE attribution_strategy = 'fair_share_14d'
    AND transaction_date BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
)
SELECT c.ref AS subcampaign_number, COUNT(*) AS "rows",
       CAST(SUM(c.attributed_amount) AS DECIMAL(28, 2)) AS amount
FROM credits c
WHERE NOT EXISTS (SELECT 1 FROM campaign_map m WHERE m.subcampaign_number = c.ref)
GROUP BY c.ref
