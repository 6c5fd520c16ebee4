-- For each UTC date from 2024-03-01, PSI and KS of the trailing seven days of trip features against trips before it.
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
long AS (
  SELECT 'traffic_density' AS feature, traffic_density AS v, (started_at AT TIME ZONE 'UTC')::DATE AS day, started_at FROM t WHERE traffic_density IS NOT NULL
  UNION ALL SELECT 'actual_eta', actual_eta, (started_at AT TIME ZONE 'UTC')::DATE, started_at FROM t WHERE actual_eta IS NOT NULL
),
lastd AS (SELECT max((started_at AT TIME ZONE 'UTC')::DATE) AS last FROM t),
dates AS (SELECT unnest(generate_series(DATE '2024-03-01', (SELECT last FROM lastd), INTERVAL 1 DAY))::DATE AS window_end),
base AS (SELECT feature, v FROM long WHERE started_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'),
prod AS (SELECT d.window_end, l.feature, l.v FROM dates d JOIN long l ON l.day BETWEEN d.window_end - 6 AND d.window_end),
bounds AS (
  SELECT feature, count(*) AS nb, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM base GROUP BY feature
),
sides AS (SELECT NULL::DATE AS window_end, feature, v, 'b' AS side FROM base UNION ALL SELECT window_end, feature, v, 'p' FROM prod),
idx AS (
  SELECT s.window_end, s.feature, s.side, s.v, b.lo, b.hi, (b.hi - b.lo) / 10 AS step,
         least(greatest(floor((s.v - b.lo) * (10.0 / (b.hi - b.lo))), 0), 9) AS i
  FROM sides s JOIN bounds b USING (feature)
),
binned AS (
  SELECT window_end, feature, side,
         CASE WHEN v < lo OR v > hi THEN NULL WHEN v < lo + i * step THEN i - 1
              WHEN v >= (CASE WHEN i + 1 >= 10 THEN hi ELSE lo + (i + 1) * step END) AND i <> 9 THEN i + 1 ELSE i END + 1 AS bin
  FROM idx
),
bc AS (SELECT feature, bin, count(*) AS c FROM binned WHERE side = 'b' AND bin IS NOT NULL GROUP BY 1, 2),
pt AS (SELECT window_end, feature, count(*) AS np FROM binned WHERE side = 'p' GROUP BY 1, 2),
pc AS (SELECT window_end, feature, bin, count(*) AS c FROM binned WHERE side = 'p' AND bin IS NOT NULL GROUP BY 1, 2, 3),
grid AS (SELECT pt.*, b.nb, r.bin FROM pt JOIN bounds b USING (feature) CROSS JOIN range(1, 11) r(bin)),
shares AS (
  SELECT g.window_end, g.feature,
         CASE WHEN coalesce(bc.c, 0) = 0 THEN 0.0001 ELSE bc.c / g.nb::DOUBLE END AS r,
         CASE WHEN coalesce(pc.c, 0) = 0 THEN 0.0001 ELSE pc.c / g.np::DOUBLE END AS p
  FROM grid g LEFT JOIN bc ON bc.feature = g.feature AND bc.bin = g.bin
  LEFT JOIN pc ON pc.window_end = g.window_end AND pc.feature = g.feature AND pc.bin = g.bin
),
psi AS (SELECT window_end, feature, sum((p - r) * ln(p / r)) AS psi FROM shares GROUP BY 1, 2),
bv AS (SELECT feature, v, count(*) AS c FROM base GROUP BY 1, 2),
pv AS (SELECT window_end, feature, v, count(*) AS c FROM prod GROUP BY 1, 2, 3),
merged AS (
  SELECT pt.window_end, pt.feature, x.v, coalesce(bv.c, 0) AS bcnt, coalesce(pv.c, 0) AS pcnt
  FROM pt
  JOIN (SELECT feature, v FROM bv UNION SELECT feature, v FROM pv) x ON x.feature = pt.feature
  LEFT JOIN bv ON bv.feature = x.feature AND bv.v = x.v
  LEFT JOIN pv ON pv.window_end = pt.window_end AND pv.feature = x.feature AND pv.v = x.v
),
walk AS (
  SELECT m.window_end, m.feature,
         abs(sum(bcnt) OVER w / b.nb::DOUBLE - sum(pcnt) OVER w / pt.np::DOUBLE) AS gap
  FROM merged m JOIN bounds b USING (feature) JOIN pt ON pt.window_end = m.window_end AND pt.feature = m.feature
  WINDOW w AS (PARTITION BY m.window_end, m.feature ORDER BY m.v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ks AS (SELECT window_end, feature, max(gap) AS ks_statistic FROM walk GROUP BY 1, 2),
g2 AS (SELECT d.window_end, f.feature FROM dates d CROSS JOIN (VALUES ('traffic_density'), ('actual_eta')) f(feature))
SELECT g2.window_end, g2.feature, coalesce(pt.np, 0)::BIGINT AS n_rows, psi.psi, ks.ks_statistic,
       CASE WHEN psi.psi IS NULL THEN NULL WHEN psi.psi < 0.1 THEN 'OK' WHEN psi.psi < 0.2 THEN 'WARNING' ELSE 'ALERT' END AS status
FROM g2 LEFT JOIN pt USING (window_end, feature) LEFT JOIN psi USING (window_end, feature) LEFT JOIN ks USING (window_end, feature)
