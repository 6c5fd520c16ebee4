-- Data-quality rules over the trips completed in the 24 hours before the midnight after the latest completion.
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
cut AS (SELECT date_trunc('day', max(completed_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS a FROM t),
b AS (SELECT t.* FROM t, cut WHERE completed_at AT TIME ZONE 'UTC' >= cut.a - INTERVAL 24 HOUR
                              AND completed_at AT TIME ZONE 'UTC' < cut.a AND actual_route IS NOT NULL),
v AS (
  SELECT 'no_null_key_features' AS rule, count(*) FILTER (WHERE traffic_density IS NULL OR actual_eta IS NULL OR weather IS NULL) AS violations FROM b
  UNION ALL SELECT 'eta_positive', count(*) FILTER (WHERE actual_eta IS NULL OR NOT actual_eta > 0) FROM b
  UNION ALL SELECT 'density_in_range', count(*) FILTER (WHERE traffic_density IS NULL OR NOT (traffic_density BETWEEN 0 AND 1)) FROM b
  UNION ALL SELECT 'no_future_timestamps', count(*) FILTER (WHERE started_at IS NULL OR NOT (started_at AT TIME ZONE 'UTC' < (SELECT a FROM cut))) FROM b
  UNION ALL SELECT 'minimum_sample_size', CASE WHEN count(*) < 100 THEN 1 ELSE 0 END FROM b
)
SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed, (SELECT max(violations) FROM v) = 0 AS batch_passed FROM v
