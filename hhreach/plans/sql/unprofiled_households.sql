-- Fact-table household ids (all rows, 'N/A' included) with no profile.
WITH facts AS (
  SELECT luid, 1 AS tx, 0 AS imp FROM attributed_transactions WHERE luid IS NOT NULL
  UNION ALL
  SELECT luid, 0, 1 FROM impressions_display WHERE luid IS NOT NULL
  UNION ALL
  SELECT luid, 0, 1 FROM impressions_dsp WHERE luid IS NOT NULL
)
SELECT f.luid, CAST(SUM(f.tx) AS BIGINT) AS transaction_rows,
       CAST(SUM(f.imp) AS BIGINT) AS impression_rows
FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM persons p
                  WHERE p.household_id IS NOT NULL AND CAST(p.household_id AS VARCHAR) = f.luid)
GROUP BY f.luid
