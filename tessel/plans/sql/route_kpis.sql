-- Per region: acceptance, mean ETA error, reroute rate and share of trips that followed the suggested route.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE completed_at IS NOT NULL),
single AS (
  SELECT trip_id, any_value(predicted_route) AS route FROM trip_predictions WHERE trip_id IS NOT NULL
  GROUP BY trip_id HAVING count(*) = 1
)
SELECT t.region, count(*)::BIGINT AS trips, avg(t.customer_accepted::INT::DOUBLE) AS acceptance_rate,
       avg(t.rerouted::INT::DOUBLE) AS reroute_rate, avg(t.actual_eta - t.predicted_eta) AS mean_eta_error,
       avg(CASE WHEN t.actual_route IS NOT NULL AND s.route IS NOT NULL THEN (t.actual_route = s.route)::INT::DOUBLE END)
         AS route_followed_rate
FROM t LEFT JOIN single s ON s.trip_id = t.trip_id
GROUP BY t.region
