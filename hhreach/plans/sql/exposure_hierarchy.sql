SELECT e.luid, e.campaign_id, c.campaign_name, h.advertiser_name, h.start_date, h.end_date,
       h.division_L0, h.department_L1, h.category_L2, h.subcategory_L3
FROM exposed_households e
LEFT JOIN campaigns c ON e.campaign_id = c.campaign_id
LEFT JOIN campaign_hierarchy_distinct h ON c.campaign_name = h.campaign_name
