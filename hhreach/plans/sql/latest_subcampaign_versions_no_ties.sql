SELECT subcampaign_id, version, subcampaign_number, campaign_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY subcampaign_id
      ORDER BY version DESC, subcampaign_number ASC NULLS LAST, campaign_id ASC NULLS LAST) AS rn
  FROM subcampaigns WHERE subcampaign_id IS NOT NULL AND version IS NOT NULL) t
WHERE rn = 1
