-- Exposed, profiled households per campaign and segment.
SELECT e.campaign_id, p.ranked, p.gender, p.income, p.education, p.state_code, p.age,
       p.marital_status, p.household_size, p.number_children,
       COUNT(DISTINCT e.luid) AS unique_hhs
FROM exposed_households e
JOIN household_profile p ON e.luid = p.luid
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
