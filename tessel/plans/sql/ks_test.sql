-- Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value of numeric flight columns, production against baseline.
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
vals AS (
  SELECT feature, value, count(*) FILTER (WHERE side = 'b') AS bc, count(*) FILTER (WHERE side = 'p') AS pc
  FROM sides GROUP BY feature, value
),
tot AS (SELECT feature, sum(bc)::DOUBLE AS nb, sum(pc)::DOUBLE AS np FROM vals GROUP BY feature),
walk AS (
  SELECT v.feature,
         abs(sum(bc) OVER w / t.nb - sum(pc) OVER w / t.np) AS gap
  FROM vals v JOIN tot t USING (feature)
  WINDOW w AS (PARTITION BY v.feature ORDER BY v.value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
stat AS (SELECT feature, max(gap) AS d FROM walk GROUP BY feature),
x AS (SELECT s.feature, t.nb, t.np, s.d, sqrt(t.nb * t.np / (t.nb + t.np)) * s.d AS x FROM stat s JOIN tot t USING (feature)),
series AS (
  SELECT feature, sum(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * k * k * x * x)) AS s
  FROM x CROSS JOIN range(1, 101) r(k) GROUP BY feature
),
p AS (
  SELECT x.feature, x.nb, x.np, x.d,
         CASE WHEN x.x < 0.05 THEN 1.0 ELSE least(1.0, greatest(0.0, 2 * series.s)) END AS ks_p
  FROM x JOIN series USING (feature)
)
SELECT feature, nb::BIGINT AS baseline_n, np::BIGINT AS production_n, d AS ks_statistic, ks_p, ks_p < 0.05 AS drift
FROM p
