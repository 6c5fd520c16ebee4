-- Equal-width histogram of transaction amounts and account ages, ten bins, empty bins included.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
long AS (
  SELECT 'amount' AS feature, amount AS value FROM t WHERE amount IS NOT NULL
  UNION ALL SELECT 'age_days', age_days FROM t WHERE age_days IS NOT NULL
),
b AS (SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10 AS w FROM long GROUP BY feature),
c AS (
  SELECT l.feature, CASE WHEN b.w = 0 THEN 1 ELSE least(floor((l.value - b.lo) / b.w) + 1, 10) END::INT AS bin, count(*) AS n
  FROM long l JOIN b USING (feature) GROUP BY 1, 2
),
g AS (SELECT b.*, r.bin::INT AS bin FROM b CROSS JOIN range(1, 11) r(bin) WHERE b.w > 0 OR r.bin = 1)
SELECT g.feature, g.bin, g.lo + (g.bin - 1) * g.w AS lower,
       CASE WHEN g.bin = 10 OR g.w = 0 THEN g.hi ELSE g.lo + g.bin * g.w END AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c ON c.feature = g.feature AND c.bin = g.bin
