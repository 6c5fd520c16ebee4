-- Nested trip prediction records flattened into plain columns.
SELECT prediction_id, trip_id, customer_id, predicted_at, origin[1] AS origin_lat, origin[2] AS origin_lng,
       destination[1] AS dest_lat, destination[2] AS dest_lng, len(predicted_route)::INT AS route_stops,
       array_to_string(predicted_route, ' → ') AS route_text, predicted_eta_mins,
       features.traffic_density AS traffic_density, features.time_of_day AS time_of_day, features.weather AS weather,
       features.road_incidents AS road_incidents, model_version
FROM trip_predictions
