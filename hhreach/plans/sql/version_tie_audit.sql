-- Sub-campaigns whose highest version is held by two or more rows.
WITH top AS (
  SELECT subcampaign_id, MAX(version) AS max_version FROM subcampaigns
  WHERE subcampaign_id IS NOT NULL AND version IS NOT NULL GROUP BY subcampaign_id
)
SELECT s.subcampaign_id, t.max_version, COUNT(*) AS tied_rows,
       COUNT(DISTINCT s.campaign_id) AS campaigns
FROM subcampaigns s
JOIN top t ON s.subcampaign_id = t.subcampaign_id AND s.version = t.max_version
GROUP BY s.subcampaign_id, t.max_version
HAVING COUNT(*) > 1
