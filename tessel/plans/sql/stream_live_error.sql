WITH done AS (SELECT DISTINCT trip_id, completed_at, actual_eta FROM trips WHERE completed_at IS NOT NULL AND NOT isnan(actual_eta)),
pairs AS (SELECT CAST(make_timestamp(epoch_us(completed_at)) AS DATE) AS completed_date, predicted_eta_mins - actual_eta AS off
          FROM trip_predictions JOIN done USING (trip_id)
          WHERE completed_at BETWEEN predicted_at AND predicted_at + INTERVAL 24 HOURS)
SELECT completed_date, count(*) AS n_pairs, avg(abs(off)) AS mae, avg(off) AS bias, avg(abs(off)) > 1.2 * 4.2 AS alert
FROM pairs GROUP BY completed_date
