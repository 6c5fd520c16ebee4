-- Seven-day live quality of the route model up to the latest prediction: MAE of 60 x top score, acceptance, flags.
WITH l AS (SELECT DISTINCT * FROM prediction_logs),
w AS (SELECT date_trunc('day', max(predicted_at) AT TIME ZONE 'UTC') - INTERVAL 7 DAY AS start FROM l),
r AS (SELECT l.* FROM l, w WHERE l.predicted_at AT TIME ZONE 'UTC' >= w.start AND l.actual_delay_mins IS NOT NULL),
a AS (SELECT count(*) AS n_rows, avg(abs(actual_delay_mins - 60 * score_rank1)) AS mae,
             avg(customer_accepted::INT::DOUBLE) AS acceptance FROM r)
SELECT w.start AS window_start, n_rows::BIGINT AS n_rows, mae, acceptance,
       coalesce(mae > 1.3 * 8.2, false) AS mae_degraded, coalesce(acceptance < 0.85 * 0.72, false) AS acceptance_degraded
FROM a, w
