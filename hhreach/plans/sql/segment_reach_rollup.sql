-- Exposure-report households per value of each segment column and overall.
WITH audience AS (
  SELECT DISTINCT p.* FROM household_profile p
  JOIN exposed_households e ON p.luid = e.luid
)
SELECT 'gender' AS dimension, gender AS value, COUNT(*) AS unique_hhs FROM audience GROUP BY 2
UNION ALL SELECT 'income', income, COUNT(*) FROM audience GROUP BY 2
UNION ALL SELECT 'education', education, COUNT(*) FROM audience GROUP BY 2
UNION ALL SELECT 'state_code', state_code, COUNT(*) FROM audience GROUP BY 2
UNION ALL SELECT 'age', age, COUNT(*) FROM audience GROUP BY 2
UNION ALL SELECT 'marital_status', marital_status, COUNT(*) FROM audience GROUP BY 2
UNION ALL SELECT 'household_size', CAST(household_size AS VARCHAR), COUNT(*) FROM audience GROUP BY 2
UNION ALL SELECT 'number_children', CAST(number_children AS VARCHAR), COUNT(*) FROM audience GROUP BY 2
UNION ALL SELECT 'all', NULL, COUNT(*) FROM audience
