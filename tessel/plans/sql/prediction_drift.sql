-- Weekly mean, spread and PSI of the top route score from 2024-04-01 UTC against the scores logged before it.
WITH l AS (SELECT DISTINCT * FROM prediction_logs),
base AS (SELECT score_rank1 AS v FROM l WHERE predicted_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' AND score_rank1 IS NOT NULL),
prod AS (SELECT date_trunc('week', predicted_at AT TIME ZONE 'UTC') AS week_start, score_rank1 AS v
         FROM l WHERE predicted_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
bounds AS (
  SELECT count(*) AS nb, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM base
),
sides AS (SELECT NULL::TIMESTAMP AS week_start, v, 'b' AS side FROM base UNION ALL SELECT week_start, v, 'p' FROM prod WHERE v IS NOT NULL),
idx AS (
  SELECT s.week_start, s.side, s.v, b.lo, b.hi, (b.hi - b.lo) / 10 AS step,
         least(greatest(floor((s.v - b.lo) * (10.0 / (b.hi - b.lo))), 0), 9) AS i
  FROM sides s CROSS JOIN bounds b
),
binned AS (
  SELECT week_start, side,
         CASE WHEN v < lo OR v > hi THEN NULL
              WHEN v < lo + i * step THEN i - 1
              WHEN v >= (CASE WHEN i + 1 >= 10 THEN hi ELSE lo + (i + 1) * step END) AND i <> 9 THEN i + 1
              ELSE i END + 1 AS bin
  FROM idx
),
bc AS (SELECT bin, count(*) AS c FROM binned WHERE side = 'b' AND bin IS NOT NULL GROUP BY bin),
pt AS (SELECT week_start, count(*) AS np FROM binned WHERE side = 'p' GROUP BY week_start),
pc AS (SELECT week_start, bin, count(*) AS c FROM binned WHERE side = 'p' AND bin IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT pt.week_start, pt.np, r.bin FROM pt CROSS JOIN range(1, 11) r(bin)),
shares AS (
  SELECT g.week_start,
         CASE WHEN coalesce(bc.c, 0) = 0 THEN 0.0001 ELSE bc.c / (SELECT nb FROM bounds)::DOUBLE END AS r,
         CASE WHEN coalesce(pc.c, 0) = 0 THEN 0.0001 ELSE pc.c / g.np::DOUBLE END AS p
  FROM grid g LEFT JOIN bc ON bc.bin = g.bin LEFT JOIN pc ON pc.week_start = g.week_start AND pc.bin = g.bin
),
psi AS (SELECT week_start, sum((p - r) * ln(p / r)) AS psi FROM shares GROUP BY week_start),
w AS (SELECT week_start, count(*) AS n_rows, avg(v) AS mean_score, stddev_pop(v) AS std_score FROM prod GROUP BY week_start)
SELECT w.week_start, w.n_rows::BIGINT AS n_rows, mean_score, std_score, psi.psi FROM w LEFT JOIN psi USING (week_start)
