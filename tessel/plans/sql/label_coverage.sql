WITH outcomes AS (SELECT DISTINCT trip_id, actual_eta FROM trips WHERE actual_eta > 0 AND NOT isnan(actual_eta)),
p AS (SELECT features, predicted_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AS recent, abs(predicted_eta_mins - actual_eta) AS error
      FROM trip_predictions LEFT JOIN outcomes USING (trip_id)),
conditions AS (
  SELECT 'weather' AS feature, lower(trim(features.weather)) AS value, recent, error FROM p
  UNION ALL SELECT 'time_of_day', lower(trim(features.time_of_day)), recent, error FROM p
  UNION ALL SELECT 'road_incidents', CAST(features.road_incidents AS VARCHAR), recent, error FROM p
  UNION ALL SELECT 'traffic_density', CASE WHEN NOT isnan(features.traffic_density)
                   THEN CAST(CAST(floor(10 * features.traffic_density) AS BIGINT) AS VARCHAR) END, recent, error FROM p),
grouped AS (SELECT feature, value, count(*) FILTER (WHERE NOT recent) / nullif((SELECT count(*) FROM p WHERE NOT recent), 0) AS reference_share,
                   count(*) FILTER (WHERE recent) / nullif((SELECT count(*) FROM p WHERE recent), 0) AS recent_share,
                   count(error) FILTER (WHERE recent) AS fresh_labels, avg(error) FILTER (WHERE recent) AS recent_mae
            FROM conditions GROUP BY feature, value)
SELECT *, CASE WHEN recent_mae IS NULL OR recent_mae <= 1.2 * 4.2 THEN 'monitor' WHEN fresh_labels >= 100 THEN 'retrain' ELSE 'collect_data' END AS action
FROM grouped
