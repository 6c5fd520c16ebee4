-- Durbin-Watson of trip ETA residuals in start order, and residual mean and variance per predicted-ETA bin.
WITH t AS (SELECT trip_id, started_at, predicted_eta, actual_eta - predicted_eta AS e
           FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE actual_eta IS NOT NULL AND predicted_eta IS NOT NULL),
o AS (SELECT e, lag(e) OVER (ORDER BY started_at, trip_id) AS prev FROM t),
dw AS (SELECT sum((e - prev) ^ 2) / sum(e * e) AS durbin_watson FROM o),
b AS (SELECT min(predicted_eta) AS lo, max(predicted_eta) AS hi, (max(predicted_eta) - min(predicted_eta)) / 10 AS w FROM t),
binned AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(floor((predicted_eta - lo) / w) + 1, 10) END::INT AS bin, e, lo, hi, w FROM t, b)
SELECT bin, any_value(lo) + (bin - 1) * any_value(w) AS lower,
       CASE WHEN bin = 10 THEN any_value(hi) ELSE any_value(lo) + bin * any_value(w) END AS upper,
       count(*)::BIGINT AS n, avg(e) AS mean_residual, var_pop(e) AS var_residual, any_value(durbin_watson) AS durbin_watson
FROM binned, dw GROUP BY bin
