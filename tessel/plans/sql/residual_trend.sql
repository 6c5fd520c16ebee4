-- Weekly mean residual (prediction minus actual) of trip ETAs by Monday-start UTC week, and its slope per week.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE actual_eta IS NOT NULL AND predicted_eta IS NOT NULL),
w AS (
  SELECT date_trunc('week', started_at AT TIME ZONE 'UTC') AS week_start, count(*) AS n_rows,
         avg(predicted_eta - actual_eta) AS mean_residual
  FROM t GROUP BY 1
),
n AS (SELECT *, epoch(week_start - min(week_start) OVER ()) / (7 * 86400.0) AS wk FROM w),
s AS (SELECT CASE WHEN count(*) >= 2 THEN regr_slope(mean_residual, wk) END AS slope_per_week FROM n)
SELECT week_start, n_rows::BIGINT AS n_rows, mean_residual, slope_per_week FROM n CROSS JOIN s
