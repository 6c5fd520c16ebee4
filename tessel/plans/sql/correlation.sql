-- Sample covariance and Pearson correlation of every ordered pair of trip features, with redundant pairs flagged.
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
pairs AS (
  SELECT 'actual_eta' AS feature_a, 'actual_eta' AS feature_b, count(*) FILTER (WHERE actual_eta IS NOT NULL AND actual_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(actual_eta::DOUBLE, actual_eta::DOUBLE) AS covariance, corr(actual_eta::DOUBLE, actual_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'actual_eta' AS feature_a, 'predicted_eta' AS feature_b, count(*) FILTER (WHERE actual_eta IS NOT NULL AND predicted_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(actual_eta::DOUBLE, predicted_eta::DOUBLE) AS covariance, corr(actual_eta::DOUBLE, predicted_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'actual_eta' AS feature_a, 'traffic_density' AS feature_b, count(*) FILTER (WHERE actual_eta IS NOT NULL AND traffic_density IS NOT NULL)::BIGINT AS n,
         covar_samp(actual_eta::DOUBLE, traffic_density::DOUBLE) AS covariance, corr(actual_eta::DOUBLE, traffic_density::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'actual_eta' AS feature_a, 'road_incidents' AS feature_b, count(*) FILTER (WHERE actual_eta IS NOT NULL AND road_incidents IS NOT NULL)::BIGINT AS n,
         covar_samp(actual_eta::DOUBLE, road_incidents::DOUBLE) AS covariance, corr(actual_eta::DOUBLE, road_incidents::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'predicted_eta' AS feature_a, 'actual_eta' AS feature_b, count(*) FILTER (WHERE predicted_eta IS NOT NULL AND actual_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(predicted_eta::DOUBLE, actual_eta::DOUBLE) AS covariance, corr(predicted_eta::DOUBLE, actual_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'predicted_eta' AS feature_a, 'predicted_eta' AS feature_b, count(*) FILTER (WHERE predicted_eta IS NOT NULL AND predicted_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(predicted_eta::DOUBLE, predicted_eta::DOUBLE) AS covariance, corr(predicted_eta::DOUBLE, predicted_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'predicted_eta' AS feature_a, 'traffic_density' AS feature_b, count(*) FILTER (WHERE predicted_eta IS NOT NULL AND traffic_density IS NOT NULL)::BIGINT AS n,
         covar_samp(predicted_eta::DOUBLE, traffic_density::DOUBLE) AS covariance, corr(predicted_eta::DOUBLE, traffic_density::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'predicted_eta' AS feature_a, 'road_incidents' AS feature_b, count(*) FILTER (WHERE predicted_eta IS NOT NULL AND road_incidents IS NOT NULL)::BIGINT AS n,
         covar_samp(predicted_eta::DOUBLE, road_incidents::DOUBLE) AS covariance, corr(predicted_eta::DOUBLE, road_incidents::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'traffic_density' AS feature_a, 'actual_eta' AS feature_b, count(*) FILTER (WHERE traffic_density IS NOT NULL AND actual_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(traffic_density::DOUBLE, actual_eta::DOUBLE) AS covariance, corr(traffic_density::DOUBLE, actual_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'traffic_density' AS feature_a, 'predicted_eta' AS feature_b, count(*) FILTER (WHERE traffic_density IS NOT NULL AND predicted_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(traffic_density::DOUBLE, predicted_eta::DOUBLE) AS covariance, corr(traffic_density::DOUBLE, predicted_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'traffic_density' AS feature_a, 'traffic_density' AS feature_b, count(*) FILTER (WHERE traffic_density IS NOT NULL AND traffic_density IS NOT NULL)::BIGINT AS n,
         covar_samp(traffic_density::DOUBLE, traffic_density::DOUBLE) AS covariance, corr(traffic_density::DOUBLE, traffic_density::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'traffic_density' AS feature_a, 'road_incidents' AS feature_b, count(*) FILTER (WHERE traffic_density IS NOT NULL AND road_incidents IS NOT NULL)::BIGINT AS n,
         covar_samp(traffic_density::DOUBLE, road_incidents::DOUBLE) AS covariance, corr(traffic_density::DOUBLE, road_incidents::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'road_incidents' AS feature_a, 'actual_eta' AS feature_b, count(*) FILTER (WHERE road_incidents IS NOT NULL AND actual_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(road_incidents::DOUBLE, actual_eta::DOUBLE) AS covariance, corr(road_incidents::DOUBLE, actual_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'road_incidents' AS feature_a, 'predicted_eta' AS feature_b, count(*) FILTER (WHERE road_incidents IS NOT NULL AND predicted_eta IS NOT NULL)::BIGINT AS n,
         covar_samp(road_incidents::DOUBLE, predicted_eta::DOUBLE) AS covariance, corr(road_incidents::DOUBLE, predicted_eta::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'road_incidents' AS feature_a, 'traffic_density' AS feature_b, count(*) FILTER (WHERE road_incidents IS NOT NULL AND traffic_density IS NOT NULL)::BIGINT AS n,
         covar_samp(road_incidents::DOUBLE, traffic_density::DOUBLE) AS covariance, corr(road_incidents::DOUBLE, traffic_density::DOUBLE) AS correlation FROM t
  UNION ALL
  SELECT 'road_incidents' AS feature_a, 'road_incidents' AS feature_b, count(*) FILTER (WHERE road_incidents IS NOT NULL AND road_incidents IS NOT NULL)::BIGINT AS n,
         covar_samp(road_incidents::DOUBLE, road_incidents::DOUBLE) AS covariance, corr(road_incidents::DOUBLE, road_incidents::DOUBLE) AS correlation FROM t
)
SELECT feature_a, feature_b, n, covariance, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation,
       feature_a <> feature_b AND coalesce(abs(correlation) > 0.99, false) AS redundant
FROM pairs
