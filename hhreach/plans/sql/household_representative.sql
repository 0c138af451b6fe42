WITH counts AS (
  SELECT household_id, COUNT(*) FILTER (WHERE gender = 'FEMALE') AS f,
         COUNT(*) FILTER (WHERE gender = 'MALE') AS m
  FROM persons WHERE household_id IS NOT NULL GROUP BY household_id
), ranking AS (
  SELECT p.household_id, p.person_id, p.gender, p.age_raw,
    ROW_NUMBER() OVER (PARTITION BY p.household_id ORDER BY
      CASE WHEN c.f > c.m THEN CASE WHEN p.gender = 'FEMALE' THEN p.age_raw END
           WHEN c.m > c.f THEN CASE WHEN p.gender = 'MALE' THEN p.age_raw END
           ELSE p.age_raw END DESC NULLS LAST,
      CASE WHEN (c.f > c.m AND p.gender = 'FEMALE') OR (c.m > c.f AND p.gender = 'MALE') THEN 0 ELSE 1 END,
      p.person_id) AS rn
  FROM persons p JOIN counts c ON p.household_id = c.household_id
)
SELECT household_id, person_id, gender, age_raw FROM ranking WHERE rn = 1
