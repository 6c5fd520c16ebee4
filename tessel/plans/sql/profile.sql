-- Descriptive statistics of each numeric flight column over the latest record of each flight.
WITH cf AS (
  SELECT CASE WHEN isnan(actual_delay_mins) THEN NULL ELSE actual_delay_mins END AS actual_delay_mins,
         CASE WHEN isnan(taxi_out_mins) THEN NULL ELSE taxi_out_mins END AS taxi_out_mins, gates_in_use
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
),
long AS (
  SELECT 'actual_delay_mins' AS feature, actual_delay_mins AS v FROM cf WHERE actual_delay_mins IS NOT NULL
  UNION ALL SELECT 'taxi_out_mins', taxi_out_mins FROM cf WHERE taxi_out_mins IS NOT NULL
  UNION ALL SELECT 'gates_in_use', gates_in_use::DOUBLE FROM cf WHERE gates_in_use IS NOT NULL
),
m AS (SELECT feature, avg(v) AS mean FROM long GROUP BY feature),
mom AS (
  SELECT l.feature, count(*) AS n, any_value(m.mean) AS mean, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.75) AS q3, min(v) AS mn, max(v) AS mx, var_pop(v) AS variance, stddev_pop(v) AS stddev,
         avg((v - m.mean) ^ 2) AS m2, avg((v - m.mean) ^ 3) AS m3, avg((v - m.mean) ^ 4) AS m4
  FROM long l JOIN m USING (feature) GROUP BY l.feature
),
md AS (SELECT feature, v AS mode FROM (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v) AS r
                                      FROM long GROUP BY feature, v) WHERE r = 1)
SELECT feature, n::BIGINT AS n, mean, median, q1, q3, q3 - q1 AS iqr, mode, mn AS min, mx AS max, mx - mn AS range,
       variance, stddev, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM mom JOIN md USING (feature)
