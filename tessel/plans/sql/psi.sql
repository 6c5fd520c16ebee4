-- Population stability index of numeric flight columns, production (from 2024-07-01 local) against baseline,
-- over ten equal-width baseline bins; a value on an inner edge belongs to the upper bin, the maximum to the last.
WITH cf AS (
  SELECT departure_time,
         CASE WHEN isnan(actual_delay_mins) THEN NULL ELSE actual_delay_mins END AS actual_delay_mins,
         CASE WHEN isnan(taxi_out_mins) THEN NULL ELSE taxi_out_mins END AS taxi_out_mins,
         gates_in_use
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT 'actual_delay_mins' AS feature, actual_delay_mins AS value, departure_time FROM cf WHERE actual_delay_mins IS NOT NULL
  UNION ALL SELECT 'taxi_out_mins', taxi_out_mins, departure_time FROM cf WHERE taxi_out_mins IS NOT NULL
  UNION ALL SELECT 'gates_in_use', gates_in_use::DOUBLE, departure_time FROM cf WHERE gates_in_use IS NOT NULL
),
sides AS (
  SELECT feature, value, CASE WHEN departure_time < TIMESTAMP '2024-07-01 00:00:00' THEN 'b' ELSE 'p' END AS side FROM long
),
bounds AS (
  SELECT feature, count(*) AS baseline_n,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM sides WHERE side = 'b' GROUP BY feature
),
idx AS (
  SELECT s.feature, s.side, s.value, b.lo, b.hi, (b.hi - b.lo) / 10 AS step,
         least(greatest(floor((s.value - b.lo) * (10.0 / (b.hi - b.lo))), 0), 9) AS i
  FROM sides s JOIN bounds b USING (feature)
),
binned AS (
  SELECT feature, side,
         CASE WHEN value < lo OR value > hi THEN NULL
              WHEN value < lo + i * step THEN i - 1
              WHEN value >= (CASE WHEN i + 1 >= 10 THEN hi ELSE lo + (i + 1) * step END) AND i <> 9 THEN i + 1
              ELSE i END + 1 AS bin
  FROM idx
),
totals AS (SELECT feature, count(*) FILTER (WHERE side = 'p') AS production_n FROM binned GROUP BY feature),
counts AS (
  SELECT feature, bin, count(*) FILTER (WHERE side = 'b') AS bc, count(*) FILTER (WHERE side = 'p') AS pc
  FROM binned WHERE bin IS NOT NULL GROUP BY feature, bin
),
grid AS (
  SELECT b.feature, b.baseline_n, t.production_n, g.bin
  FROM bounds b JOIN totals t USING (feature) CROSS JOIN range(1, 11) g(bin)
  WHERE t.production_n > 0
),
shares AS (
  SELECT g.feature, g.baseline_n, g.production_n,
         CASE WHEN coalesce(c.bc, 0) = 0 THEN 0.0001 ELSE c.bc / g.baseline_n::DOUBLE END AS r,
         CASE WHEN coalesce(c.pc, 0) = 0 THEN 0.0001 ELSE c.pc / g.production_n::DOUBLE END AS p
  FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.bin = g.bin
),
psi AS (
  SELECT feature, any_value(baseline_n) AS baseline_n, any_value(production_n) AS production_n, sum((p - r) * ln(p / r)) AS psi
  FROM shares GROUP BY feature
)
SELECT feature, baseline_n::BIGINT AS baseline_n, production_n::BIGINT AS production_n, psi,
       CASE WHEN psi < 0.1 THEN 'OK' WHEN psi < 0.2 THEN 'WARNING' ELSE 'ALERT' END AS status
FROM psi
