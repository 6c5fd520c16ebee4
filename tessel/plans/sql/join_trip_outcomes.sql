-- Each trip prediction with the trip it led to; unmatched predictions flagged.
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips)
SELECT p.prediction_id, p.trip_id, p.predicted_eta_mins, t.trip_id IS NOT NULL AS matched, t.actual_eta,
       t.weather AS weather_actual, t.customer_accepted, t.rerouted, t.actual_eta - p.predicted_eta_mins AS eta_error
FROM trip_predictions p LEFT JOIN t ON t.trip_id = p.trip_id
