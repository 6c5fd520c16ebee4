-- For each valid route request, the airport features of its origin and destination in its time bucket, with a found flag.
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
raw AS (
  SELECT request_id, json_valid(payload) AND ltrim(payload) LIKE '{%' AS is_obj,
         CASE WHEN json_valid(payload) AND ltrim(payload) LIKE '{%' THEN payload ELSE '{}' END AS j
  FROM route_requests
),
req AS (
  SELECT request_id, is_obj,
         j ->> 'flight_number' AS fn, j ->> 'origin' AS o, j ->> 'destination' AS d,
         j ->> 'departure_time' AS dt, j ->> 'aircraft_type' AS ac
  FROM raw
),
parsed AS (
  SELECT request_id, o AS origin, d AS destination,
         is_obj AND coalesce(regexp_matches(fn, '\S'), false) AND coalesce(regexp_matches(ac, '\S'), false)
           AND coalesce(regexp_full_match(o, '[A-Z]{3}'), false) AND coalesce(regexp_full_match(d, '[A-Z]{3}'), false)
           AND coalesce(regexp_full_match(dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?'), false)
           AND try_cast(dt AS TIMESTAMP) IS NOT NULL AS is_valid,
         try_cast(dt AS TIMESTAMP) AS departure_time
  FROM req
),
k AS (
  SELECT request_id, 'origin' AS side, origin AS airport_code, departure_time FROM parsed WHERE is_valid
  UNION ALL SELECT request_id, 'destination', destination, departure_time FROM parsed WHERE is_valid
),
kb AS (
  SELECT *, CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak'
                 WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
                 WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket FROM k
)
SELECT kb.request_id, kb.side, kb.airport_code, kb.time_bucket, g.airport_code IS NOT NULL AS found,
       g.runway_utilization, g.avg_departure_delay, g.gate_occupancy_rate, g.taxi_out_time_avg, g.cancellation_rate,
       g.weather_severity, g.visibility_score, g.wind_severity
FROM kb LEFT JOIN gold_airport g ON g.airport_code = kb.airport_code AND g.time_bucket = kb.time_bucket
