-- Airport and route features behind the seven days of logged predictions before the latest prediction.
WITH gold_airport AS (
WITH cf AS (
  SELECT flight_id, origin, departure_time, lower(trim(status)) AS status,
         CASE WHEN isnan(actual_delay_mins) THEN NULL ELSE actual_delay_mins END AS actual_delay_mins,
         CASE WHEN isnan(taxi_out_mins) THEN NULL ELSE taxi_out_mins END AS taxi_out_mins,
         gates_in_use
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
), f AS (
  SELECT cf.*, a.runway_capacity_per_hour, a.total_gates,
         CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak'
              WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
              WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket
  FROM cf LEFT JOIN airports a ON a.airport_code = cf.origin
), d AS (
  SELECT origin AS airport_code, time_bucket, count(*) AS active_departures,
         avg(actual_delay_mins) AS avg_departure_delay,
         avg(CASE WHEN status = 'cancelled' THEN 1.0 ELSE 0.0 END) AS cancellation_rate,
         avg(taxi_out_mins) AS taxi_out_time_avg,
         avg(gates_in_use::DOUBLE / total_gates) AS gate_occupancy_rate,
         max(runway_capacity_per_hour) AS cap
  FROM f GROUP BY 1, 2
), w AS (
  SELECT airport_code,
         CASE WHEN hour(observed_at AT TIME ZONE 'UTC') BETWEEN 5 AND 9 THEN 'morning_peak'
              WHEN hour(observed_at AT TIME ZONE 'UTC') BETWEEN 10 AND 14 THEN 'midday'
              WHEN hour(observed_at AT TIME ZONE 'UTC') BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket,
         avg(severity_encoded) AS weather_severity, avg(visibility_km) AS visibility_score,
         avg(wind_speed_encoded) AS wind_severity
  FROM (SELECT DISTINCT ON (report_id) * FROM weather_reports) GROUP BY 1, 2
)
SELECT d.airport_code, d.time_bucket, d.active_departures::DOUBLE / d.cap AS runway_utilization,
       avg_departure_delay, cancellation_rate, taxi_out_time_avg, active_departures::BIGINT AS active_departures,
       gate_occupancy_rate, weather_severity, visibility_score, wind_severity
FROM d JOIN w USING (airport_code, time_bucket)
),
gold_route AS (
WITH cf AS (
  SELECT flight_id, origin, destination, via_airport, departure_time, lower(trim(status)) AS status,
         CASE WHEN isnan(actual_delay_mins) THEN NULL ELSE actual_delay_mins END AS actual_delay_mins
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
), r AS (
  SELECT origin, destination, via_airport,
         CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak'
              WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
              WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket,
         avg(actual_delay_mins) AS historical_route_delay,
         avg(CASE WHEN status = 'on_time' THEN 1.0 ELSE 0.0 END) AS route_on_time_rate,
         count(*)::BIGINT AS route_flight_frequency,
         avg(CASE WHEN status = 'cancelled' THEN 1.0 ELSE 0.0 END) AS historical_cancellation
  FROM cf WHERE via_airport IS NOT NULL GROUP BY 1, 2, 3, 4
), s AS (
  SELECT sector_id,
         CASE WHEN hour(entered_at) BETWEEN 5 AND 9 THEN 'morning_peak'
              WHEN hour(entered_at) BETWEEN 10 AND 14 THEN 'midday'
              WHEN hour(entered_at) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket,
         count(*) / 1000.0 AS airspace_sector_load
  FROM (SELECT DISTINCT flight_id, sector_id, entered_at FROM airspace_entries) GROUP BY 1, 2
)
SELECT r.origin, r.destination, r.via_airport, r.time_bucket, historical_route_delay, route_on_time_rate,
       route_flight_frequency, historical_cancellation, airspace_sector_load,
       2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(v.latitude - o.latitude) / 2), 2)
            + cos(radians(o.latitude)) * cos(radians(v.latitude)) * pow(sin(radians(v.longitude - o.longitude) / 2), 2))))
     + 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(d.latitude - v.latitude) / 2), 2)
            + cos(radians(v.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - v.longitude) / 2), 2))))
       AS route_distance_km
FROM r JOIN airports v ON v.airport_code = r.via_airport
JOIN s ON s.sector_id = v.sector_id AND s.time_bucket = r.time_bucket
LEFT JOIN airports o ON o.airport_code = r.origin
LEFT JOIN airports d ON d.airport_code = r.destination
),
l AS (SELECT DISTINCT * FROM prediction_logs),
w AS (SELECT max(predicted_at) AS e FROM l)
SELECT l.log_id, l.predicted_at, l.origin, l.destination, l.via_rank1, l.time_bucket,
       a.runway_utilization, a.avg_departure_delay, a.weather_severity, a.gate_occupancy_rate, a.cancellation_rate,
       r.historical_route_delay, r.airspace_sector_load, r.route_flight_frequency
FROM l CROSS JOIN w
JOIN gold_airport a ON a.airport_code = l.origin AND a.time_bucket = l.time_bucket
JOIN gold_route r ON r.origin = l.origin AND r.destination = l.destination AND r.via_airport = l.via_rank1 AND r.time_bucket = l.time_bucket
WHERE l.predicted_at >= date_trunc('second', w.e) - INTERVAL 7 DAY AND l.predicted_at < date_trunc('second', w.e)
