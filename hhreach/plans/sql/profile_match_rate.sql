-- Exposed pairs per campaign and the share whose household has a profile.
SELECT e.campaign_id, COUNT(*) AS exposed_hhs, COUNT(p.luid) AS profiled_hhs,
       CAST(COUNT(p.luid) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS match_rate
FROM exposed_households e
LEFT JOIN household_profile p ON e.luid = p.luid
GROUP BY e.campaign_id
