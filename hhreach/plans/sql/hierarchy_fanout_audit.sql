-- Campaigns whose name has more than one hierarchy row.
WITH h AS (
  SELECT campaign_name, COUNT(*) AS hierarchy_rows FROM campaign_hierarchy x
  WHERE campaign_name IS NOT NULL GROUP BY campaign_name
), d AS (
  SELECT campaign_name, COUNT(*) AS distinct_rows FROM campaign_hierarchy_distinct y
  WHERE campaign_name IS NOT NULL GROUP BY campaign_name
)
SELECT c.campaign_id, c.campaign_name, h.hierarchy_rows, d.distinct_rows
FROM campaigns c
JOIN h ON c.campaign_name = h.campaign_name
JOIN d ON c.campaign_name = d.campaign_name
WHERE h.hierarchy_rows > 1
