-- Listed-campaign sales per sales channel, item-set priority and profile segment.
SELECT a.sales_channel, a.itemset_priority, p.ranked, p.gender, p.income, p.education,
       p.state_code, p.age, p.marital_status, p.household_size, p.number_children,
       CAST(SUM(a.attributed_amount) AS DECIMAL(28, 2)) AS attributed_sales,
       COUNT(DISTINCT a.luid) AS unique_hhs
FROM attributed_sales a
LEFT JOIN household_profile p ON a.luid = p.luid
WHERE a.campaign_id IN ('0TWUigO', '1YfPxYW', 'yjN8w85')
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
