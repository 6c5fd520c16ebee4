-- MAE, MSE, RMSE and R2 of predicted against actual trip ETA per region.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE actual_eta IS NOT NULL AND predicted_eta IS NOT NULL)
SELECT region, count(*)::BIGINT AS n, avg(abs(actual_eta - predicted_eta)) AS mae,
       avg((actual_eta - predicted_eta) ^ 2) AS mse, sqrt(avg((actual_eta - predicted_eta) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual_eta) > 0 THEN 1 - avg((actual_eta - predicted_eta) ^ 2) / var_pop(actual_eta) END AS r2
FROM t GROUP BY region
