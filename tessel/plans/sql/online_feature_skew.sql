-- The newest traffic and weather record that had arrived by each prediction.
WITH trip AS (SELECT DISTINCT trip_id, region FROM trips),
asked AS (
    SELECT p.prediction_id, p.predicted_at, trip.region, features.traffic_density AS density, features.road_incidents AS incidents
    FROM trip_predictions p JOIN trip USING (trip_id)
),
event AS (
    SELECT DISTINCT ON (event_id) event_id, event_type, region, event_time, arrival_time,
           CAST(payload ->> 'density' AS DOUBLE) AS density, CAST(payload ->> 'incidents' AS INTEGER) AS incidents
    FROM feature_events WHERE event_type IN ('traffic_update', 'weather_update')
),
held AS (
    SELECT a.prediction_id, e.event_type, arg_max(e, (e.event_time, e.event_id)) AS e
    FROM asked a JOIN event e ON e.region = a.region AND e.arrival_time <= a.predicted_at
    GROUP BY ALL
),
joined AS (
    SELECT a.*, epoch_us(a.predicted_at) - epoch_us(t.e.event_time) AS traffic_age, epoch_us(a.predicted_at) - epoch_us(w.e.event_time) AS weather_age,
           coalesce(traffic_age < 300000000, false) AS traffic_live, coalesce(weather_age < 600000000, false) AS weather_live,
           t.e.density AS held_density, t.e.incidents AS held_incidents
    FROM asked a LEFT JOIN held t ON t.prediction_id = a.prediction_id AND t.event_type = 'traffic_update'
    LEFT JOIN held w ON w.prediction_id = a.prediction_id AND w.event_type = 'weather_update'
)
SELECT region, count(*) AS predictions, avg(traffic_live::INTEGER) AS traffic_live_share, avg(weather_live::INTEGER) AS weather_live_share,
       avg(traffic_age) / 1e6 AS traffic_age_seconds,
       avg(abs(density - held_density)) FILTER (traffic_live) AS density_gap,
       avg(abs(incidents - held_incidents)) FILTER (traffic_live) AS incidents_gap
FROM joined GROUP BY region
