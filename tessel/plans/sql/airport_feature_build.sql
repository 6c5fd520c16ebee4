-- Gold airport features per origin airport and time bucket.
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
