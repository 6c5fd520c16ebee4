-- Adjusted R2, MAPE in percent, RMSLE and Huber loss (delta 1) of trip ETA predictions, one predictor.
WITH t AS (SELECT actual_eta AS y, predicted_eta AS f FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
           WHERE actual_eta IS NOT NULL AND predicted_eta IS NOT NULL),
a AS (
  SELECT count(*) AS n, avg((y - f) ^ 2) AS mse, var_pop(y) AS vy,
         100 * avg(CASE WHEN y <> 0 THEN abs((y - f) / y) END) AS mape, count(*) FILTER (WHERE y = 0) AS mape_skipped,
         sqrt(avg(CASE WHEN y > -1 AND f > -1 THEN (ln(1 + f) - ln(1 + y)) ^ 2 END)) AS rmsle,
         count(*) FILTER (WHERE NOT (y > -1 AND f > -1)) AS rmsle_skipped,
         avg(CASE WHEN abs(y - f) <= 1.0 THEN 0.5 * (y - f) ^ 2 ELSE 1.0 * (abs(y - f) - 0.5) END) AS huber
  FROM t
)
SELECT n::BIGINT AS n, 1 - (1 - (1 - mse / vy)) * (n - 1) / (n - 1 - 1) AS adjusted_r2, mape, mape_skipped::BIGINT AS mape_skipped,
       rmsle, rmsle_skipped::BIGINT AS rmsle_skipped, huber
FROM a
