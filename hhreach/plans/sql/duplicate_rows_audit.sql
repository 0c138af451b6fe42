-- Total, distinct and repeated rows of every input table.
WITH counts AS (
  SELECT 'persons' AS table_name, (SELECT COUNT(*) FROM persons) AS total_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM persons)) AS distinct_rows
  UNION ALL SELECT 'subcampaigns', (SELECT COUNT(*) FROM subcampaigns),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subcampaigns))
  UNION ALL SELECT 'campaigns', (SELECT COUNT(*) FROM campaigns),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM campaigns))
  UNION ALL SELECT 'attributed_transactions', (SELECT COUNT(*) FROM attributed_transactions),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM attributed_transactions))
  UNION ALL SELECT 'campaign_dim', (SELECT COUNT(*) FROM campaign_dim),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM campaign_dim))
  UNION ALL SELECT 'opportunities', (SELECT COUNT(*) FROM opportunities),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM opportunities))
  UNION ALL SELECT 'impressions_display', (SELECT COUNT(*) FROM impressions_display),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM impressions_display))
  UNION ALL SELECT 'impressions_dsp', (SELECT COUNT(*) FROM impressions_dsp),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM impressions_dsp))
)
SELECT table_name, CAST(total_rows AS BIGINT) AS total_rows,
       CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(total_rows - distinct_rows AS BIGINT) AS repeated_rows
FROM counts
