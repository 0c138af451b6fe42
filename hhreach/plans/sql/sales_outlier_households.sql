-- Households above the smallest total covering at least 99.9% of households.
WITH totals AS (
  SELECT luid, SUM(attributed_amount) AS total FROM attributed_sales a
  WHERE luid IS NOT NULL AND luid <> 'N/A'
  GROUP BY luid HAVING SUM(attributed_amount) IS NOT NULL
), covered AS (
  SELECT total, COUNT(*) OVER (ORDER BY total) AS at_most, COUNT(*) OVER () AS n FROM totals
), cut AS (
  SELECT MIN(total) AS q FROM covered WHERE at_most * 1000 >= n * 999
)
SELECT t.luid, CAST(t.total AS DECIMAL(28, 2)) AS total,
       RANK() OVER (ORDER BY t.total DESC) AS rank
FROM totals t, cut
WHERE t.total > cut.q
