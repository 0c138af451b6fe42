SELECT * FROM attributed_sales a
WHERE a.campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
  AND a.campaign_name IN (SELECT campaign_name FROM campaign_hierarchy h
                          WHERE h.subcategory_L3 IN ('HOT CEREAL L3', 'DOG TREATS'))
