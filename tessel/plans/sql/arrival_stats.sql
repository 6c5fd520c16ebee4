-- Airport features grouped by destination airport and time bucket.
WITH cf AS (
  SELECT destination, departure_time, lower(trim(status)) AS status,
         CASE WHEN isnan(actual_delay_mins) THEN NULL ELSE actual_delay_mins END AS actual_delay_mins
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
),
d AS (
  SELECT destination AS airport_code,
         CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak'
              WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
              WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket,
         count(*) AS arrivals, avg(actual_delay_mins) AS avg_arrival_delay,
         avg(CASE WHEN status = 'cancelled' THEN 1.0 ELSE 0.0 END) AS cancellation_rate
  FROM cf GROUP BY 1, 2
),
w AS (
  SELECT airport_code,
         CASE WHEN hour(observed_at AT TIME ZONE 'UTC') BETWEEN 5 AND 9 THEN 'morning_peak'
              WHEN hour(observed_at AT TIME ZONE 'UTC') BETWEEN 10 AND 14 THEN 'midday'
              WHEN hour(observed_at AT TIME ZONE 'UTC') BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket,
         avg(severity_encoded) AS weather_severity, avg(visibility_km) AS visibility_score, avg(wind_speed_encoded) AS wind_severity
  FROM (SELECT DISTINCT ON (report_id) * FROM weather_reports) GROUP BY 1, 2
)
SELECT d.airport_code, d.time_bucket, d.arrivals::BIGINT AS arrivals,
       d.arrivals::DOUBLE / a.runway_capacity_per_hour AS arrival_utilization, avg_arrival_delay, cancellation_rate,
       weather_severity, visibility_score, wind_severity
FROM d JOIN w USING (airport_code, time_bucket) LEFT JOIN airports a ON a.airport_code = d.airport_code
