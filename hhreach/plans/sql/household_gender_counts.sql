SELECT household_id,
       CAST(SUM(CASE WHEN gender = 'FEMALE' THEN 1 ELSE 0 END) AS BIGINT) AS female_count,
       CAST(SUM(CASE WHEN gender = 'MALE' THEN 1 ELSE 0 END) AS BIGINT) AS male_count,
       CAST(COUNT(*) AS BIGINT) AS members
FROM persons GROUP BY household_id
