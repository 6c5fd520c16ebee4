WITH stored AS (
    SELECT DISTINCT trip_id, started_at, region, traffic_density, weather, road_incidents, actual_eta, predicted_eta,
           CAST(hour(started_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
           CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS event_date
    FROM trips
    WHERE completed_at IS NOT NULL AND actual_route IS NOT NULL
), peaks AS (
    SELECT *, hour_of_day IN (7, 8, 9, 17, 18, 19) AS is_peak, actual_eta - predicted_eta AS eta_error FROM stored
)
SELECT trip_id, started_at, region, traffic_density, weather, road_incidents, actual_eta, predicted_eta, hour_of_day,
       CASE WHEN version = 'v2' THEN is_peak END AS is_peak, CASE WHEN version = 'v2' THEN eta_error END AS eta_error,
       event_date, version
FROM peaks CROSS JOIN (VALUES ('v1'), ('v2')) AS versions (version)
WHERE event_date >= DATE '2023-01-01' AND event_date < DATE '2024-09-01'
