-- Trip ETA MAE, RMSE, error rate (beyond 10 minutes) and bias against fixed baselines.
WITH t AS (SELECT predicted_eta - actual_eta AS e FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
           WHERE actual_eta IS NOT NULL AND predicted_eta IS NOT NULL),
c AS (SELECT avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(CASE WHEN abs(e) > 10 THEN 1.0 ELSE 0.0 END) AS error_rate,
             avg(e) AS bias FROM t),
r AS (
  SELECT 'mae' AS metric, 4.2 AS baseline, mae AS current FROM c
  UNION ALL SELECT 'rmse', 6.1, rmse FROM c
  UNION ALL SELECT 'error_rate', 0.021, error_rate FROM c
  UNION ALL SELECT 'bias', 0.1, bias FROM c
)
SELECT metric, baseline::DOUBLE AS baseline, current,
       CASE WHEN metric = 'mae' THEN CASE WHEN current > 1.2 * baseline THEN 'alert' ELSE 'ok' END
            WHEN abs(current) > 2 * abs(baseline) THEN 'alert' WHEN abs(current) > 1.2 * abs(baseline) THEN 'warning'
            ELSE 'ok' END AS status
FROM r
