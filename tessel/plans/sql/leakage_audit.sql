-- Trip features nearly equal to the target, columns known only after the prediction, trips across the 2024-10-01 cut.
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
c AS (
  SELECT 'target_correlation' AS "check", 'predicted_eta' AS subject, corr(predicted_eta, actual_eta) AS value FROM t
  UNION ALL SELECT 'target_correlation', 'traffic_density', corr(traffic_density, actual_eta) FROM t
  UNION ALL SELECT 'target_correlation', 'road_incidents', corr(road_incidents::DOUBLE, actual_eta) FROM t
),
a AS (SELECT 'after_prediction' AS "check", 'completed_at' AS subject,
             avg(CASE WHEN completed_at > started_at THEN 1.0 ELSE 0.0 END) AS value FROM t),
s AS (
  SELECT 'shared_ids' AS "check", 'trip_id' AS subject, count(*)::DOUBLE AS value FROM (
    SELECT trip_id FROM t GROUP BY trip_id
    HAVING bool_or(started_at < TIMESTAMPTZ '2024-10-01 00:00:00+00') AND bool_or(started_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'))
)
SELECT "check", subject, value, coalesce(abs(value) > 0.95, false) AS flagged FROM c
UNION ALL SELECT "check", subject, value, value > 0 FROM a
UNION ALL SELECT "check", subject, value, value > 0 FROM s
