-- Mean absolute ETA error of trip predictions per weather condition of the trip.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE actual_eta IS NOT NULL)
SELECT lower(trim(t.weather)) AS weather, count(*)::BIGINT AS n_rows, avg(abs(p.predicted_eta_mins - t.actual_eta)) AS mae
FROM trip_predictions p JOIN t ON t.trip_id = p.trip_id
GROUP BY 1
