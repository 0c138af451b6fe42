-- Every credit joined to the distinct feeds and days on which its household saw the campaign before.
WITH credits AS (
  SELECT row_number() OVER () AS id, * FROM {{_credits}} c
), touches AS (
  SELECT DISTINCT 'display' AS feed, luid, campaign_id, event_date FROM impressions_display WHERE luid <> 'N/A'
  UNION ALL
  SELECT DISTINCT 'dsp', luid, campaign_id, event_date FROM impressions_dsp WHERE luid <> 'N/A'
), counted AS (
  SELECT c.id, c.campaign_id, COALESCE(c.attributed_amount, 0) AS amount,
         COUNT(*) FILTER (WHERE feed = 'display') AS display, COUNT(*) FILTER (WHERE feed = 'dsp') AS dsp
  FROM credits c LEFT JOIN touches t ON c.luid = t.luid AND c.campaign_id = t.campaign_id
   AND t.event_date BETWEEN c.transaction_date - 14 AND c.transaction_date
  GROUP BY ALL
)
SELECT campaign_id,
       COALESCE(SUM(CAST(amount AS DOUBLE) * display / (display + dsp)) FILTER (WHERE display + dsp > 0), 0) AS display_sales,
       COALESCE(SUM(CAST(amount AS DOUBLE) * dsp / (display + dsp)) FILTER (WHERE display + dsp > 0), 0) AS dsp_sales,
       CAST(COALESCE(SUM(amount) FILTER (WHERE display + dsp = 0), 0) AS DECIMAL(28, 2)) AS untouched_sales
FROM counted GROUP BY campaign_id
