-- The ten profiled segments with the most sales, ties at the cut kept.
WITH ranked_rows AS (
  SELECT *, RANK() OVER (ORDER BY attributed_sales DESC, unique_hhs DESC) AS position
  FROM conversion_report_no_fanout r
  WHERE ranked IS NOT NULL AND attributed_sales IS NOT NULL
)
SELECT position, gender, income, education, state_code, age, marital_status, household_size,
       number_children, attributed_sales, unique_hhs
FROM ranked_rows WHERE position <= 10
