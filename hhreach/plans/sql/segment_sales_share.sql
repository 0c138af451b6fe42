-- Each no-fanout conversion segment's share of sales and of buying households.
WITH report AS (SELECT * FROM conversion_report_no_fanout r)
SELECT ranked, gender, income, education, state_code, age, marital_status, household_size,
       number_children, attributed_sales, unique_hhs,
       CASE WHEN SUM(attributed_sales) OVER () <> 0
            THEN CAST(attributed_sales AS DOUBLE) / CAST(SUM(attributed_sales) OVER () AS DOUBLE)
       END AS sales_share,
       CASE WHEN SUM(unique_hhs) OVER () <> 0
            THEN CAST(unique_hhs AS DOUBLE) / CAST(SUM(unique_hhs) OVER () AS DOUBLE)
       END AS hh_share
FROM report
