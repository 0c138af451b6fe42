WITH parsed AS (
  SELECT person_id, household_id, income_range,
    CASE WHEN regexp_matches(CAST(age_raw AS VARCHAR), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(regexp_replace(CAST(age_raw AS VARCHAR), '^\s+|\s+$', '', 'g') AS BIGINT) END AS age_n,
    CASE WHEN regexp_matches(CAST(adults_raw AS VARCHAR), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(regexp_replace(CAST(adults_raw AS VARCHAR), '^\s+|\s+$', '', 'g') AS BIGINT) END AS adults_n,
    CASE WHEN regexp_matches(CAST(children_raw AS VARCHAR), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(regexp_replace(CAST(children_raw AS VARCHAR), '^\s+|\s+$', '', 'g') AS BIGINT) END AS children_n
  FROM persons
)
SELECT person_id, household_id,
  CASE
    WHEN income_range = 'UNKOWN' THEN 'Unknown'
    WHEN income_range IN ('1000-14999', '15000-24999', '25000-34999', '35000-49999') THEN 'Low'
    WHEN income_range IN ('50000-74999', '75000-99999') THEN 'Medium'
    WHEN income_range IN ('100000-124999', '125000-149999', '150000-174999', '175000-199999',
                          '200000-249999', '250000+') THEN 'High'
    ELSE 'Null' END AS income,
  CASE
    WHEN age_n < 18 THEN 'Under 18'
    WHEN age_n BETWEEN 18 AND 25 THEN '18- to 25-year-olds'
    WHEN age_n BETWEEN 26 AND 40 THEN '26- to 40-year-olds'
    WHEN age_n BETWEEN 41 AND 60 THEN '41- to 60-year-olds'
    WHEN age_n >= 61 THEN '61-year-olds and Up'
    ELSE 'NULL' END AS age,
  CAST(adults_n + children_n AS BIGINT) AS household_size,
  CAST(children_n AS BIGINT) AS number_children
FROM parsed
