-- Profiles per (household_size, number_children) and their share of all profiles.
SELECT household_size, number_children, COUNT(*) AS households,
       CAST(COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS share
FROM household_profile p GROUP BY household_size, number_children
