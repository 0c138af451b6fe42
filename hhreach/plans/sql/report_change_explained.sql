WITH current_subcampaigns AS (
  SELECT s.subcampaign_number, s.campaign_id
  FROM subcampaigns s JOIN campaigns USING (campaign_id)
  WHERE s.version = (SELECT MAX(version) FROM subcampaigns v WHERE v.subcampaign_id = s.subcampaign_id)
),
runs (run, first_day, last_day) AS (
  VALUES ('before', DATE '2023-08-31', DATE '2024-08-31'), ('after', DATE '2023-09-30', DATE '2024-09-30')
),
sales AS (
  SELECT campaign_id, run, transaction_date AS day, loaded_at::DATE AS loaded, COALESCE(attributed_amount, 0) AS amount
  FROM attributed_transactions
  JOIN current_subcampaigns ON TRY_CAST(subcampaign_ref AS BIGINT) = subcampaign_number
  JOIN runs ON transaction_date BETWEEN first_day AND last_day AND COALESCE(loaded_at::DATE <= last_day, TRUE)
  WHERE attribution_strategy = 'fair_share_14d'
),
impressions AS (
  SELECT luid, campaign_id, event_date, loaded_at FROM impressions_display
  UNION ALL
  SELECT luid, campaign_id, event_date, loaded_at FROM impressions_dsp
),
reach AS (
  SELECT DISTINCT campaign_id, run, luid
  FROM impressions
  JOIN runs ON event_date BETWEEN first_day AND last_day AND COALESCE(loaded_at::DATE <= last_day, TRUE)
  WHERE luid <> 'N/A' AND campaign_id IS NOT NULL
),
households AS (
  SELECT campaign_id, luid, BOOL_OR(run = 'before') AS earlier, BOOL_OR(run = 'after') AS later FROM reach GROUP BY ALL
),
amounts AS (
  SELECT campaign_id,
    SUM(amount) FILTER (run = 'before') AS sales_before,
    SUM(amount) FILTER (run = 'before' AND day < DATE '2023-09-30') AS sales_left,
    SUM(amount) FILTER (run = 'after' AND day > DATE '2024-08-31') AS sales_entered,
    SUM(amount) FILTER (run = 'after' AND day <= DATE '2024-08-31' AND loaded > DATE '2024-08-31') AS sales_late,
    SUM(amount) FILTER (run = 'after') AS sales_after
  FROM sales GROUP BY campaign_id
),
counts AS (
  SELECT campaign_id, COUNT(*) FILTER (earlier) AS hhs_before, COUNT(*) FILTER (earlier AND NOT later) AS hhs_lost,
    COUNT(*) FILTER (later AND NOT earlier) AS hhs_gained, COUNT(*) FILTER (later) AS hhs_after
  FROM households GROUP BY campaign_id
)
SELECT campaign_id, COALESCE(sales_before, 0) AS sales_before, COALESCE(sales_left, 0) AS sales_left,
  COALESCE(sales_entered, 0) AS sales_entered, COALESCE(sales_late, 0) AS sales_late, COALESCE(sales_after, 0) AS sales_after,
  COALESCE(hhs_before, 0) AS hhs_before, COALESCE(hhs_lost, 0) AS hhs_lost,
  COALESCE(hhs_gained, 0) AS hhs_gained, COALESCE(hhs_after, 0) AS hhs_after
FROM amounts FULL JOIN counts USING (campaign_id)
