-- The three least congested vias per route request by the weighted congestion formula, or a failure status.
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
b AS (
  SELECT request_id, is_valid, origin, destination,
         CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak'
              WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
              WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket
  FROM parsed
),
complete AS (
  SELECT r.origin, r.destination, r.via_airport, r.time_bucket, r.route_flight_frequency,
         r.historical_route_delay AS s_delay, r.airspace_sector_load AS s_air, a.weather_severity AS s_weather,
         a.gate_occupancy_rate AS s_gate, a.cancellation_rate AS s_cancel
  FROM gold_route r JOIN gold_airport a ON a.airport_code = r.origin AND a.time_bucket = r.time_bucket
  WHERE r.historical_route_delay IS NOT NULL AND r.airspace_sector_load IS NOT NULL AND a.weather_severity IS NOT NULL
    AND a.gate_occupancy_rate IS NOT NULL AND a.cancellation_rate IS NOT NULL
),
bounds AS (
  SELECT min(s_delay) lo1, max(s_delay) hi1, min(s_air) lo2, max(s_air) hi2, min(s_weather) lo3, max(s_weather) hi3,
         min(s_gate) lo4, max(s_gate) hi4, min(s_cancel) lo5, max(s_cancel) hi5 FROM complete
),
scored AS (
  SELECT c.*, floor(1e4 * (
           0.35 * CASE WHEN hi1 = lo1 THEN 0 ELSE (s_delay - lo1) / (hi1 - lo1) END
         + 0.25 * CASE WHEN hi2 = lo2 THEN 0 ELSE (s_air - lo2) / (hi2 - lo2) END
         + 0.20 * CASE WHEN hi3 = lo3 THEN 0 ELSE (s_weather - lo3) / (hi3 - lo3) END
         + 0.12 * CASE WHEN hi4 = lo4 THEN 0 ELSE (s_gate - lo4) / (hi4 - lo4) END
         + 0.08 * CASE WHEN hi5 = lo5 THEN 0 ELSE (s_cancel - lo5) / (hi5 - lo5) END) + 0.5) / 1e4 AS s
  FROM complete c CROSS JOIN bounds
),
staged AS (
  SELECT b.request_id,
         CASE WHEN NOT b.is_valid THEN 'invalid'
              WHEN ao.airport_code IS NULL OR ad.airport_code IS NULL THEN 'no_airport_features'
              WHEN NOT EXISTS (SELECT 1 FROM scored x WHERE x.origin = b.origin AND x.destination = b.destination
                                                     AND x.time_bucket = b.time_bucket) THEN 'no_routes'
              ELSE 'ok' END AS status,
         b.origin, b.destination, b.time_bucket
  FROM b
  LEFT JOIN gold_airport ao ON ao.airport_code = b.origin AND ao.time_bucket = b.time_bucket
  LEFT JOIN gold_airport ad ON ad.airport_code = b.destination AND ad.time_bucket = b.time_bucket
),
ranked AS (
  SELECT st.request_id, st.status, sc.via_airport, sc.s, floor(sc.s * 1000 + 0.5) / 1000 AS rounded,
         st.origin, st.destination,
         row_number() OVER (PARTITION BY st.request_id
                            ORDER BY floor(sc.s * 1000 + 0.5) / 1000, sc.route_flight_frequency DESC, sc.via_airport) AS rk
  FROM staged st JOIN scored sc ON st.status = 'ok' AND sc.origin = st.origin AND sc.destination = st.destination
                               AND sc.time_bucket = st.time_bucket
)
SELECT request_id, status, rk::INT AS rank, via_airport, origin || ' → ' || via_airport || ' → ' || destination AS route,
       rounded AS congestion_score,
       CASE WHEN s < 0.33 THEN 'LOW' WHEN s < 0.66 THEN 'MEDIUM' ELSE 'HIGH' END AS congestion_label
FROM ranked WHERE rk <= 3
UNION ALL
SELECT request_id, status, NULL::INT, NULL, NULL, NULL::DOUBLE, NULL FROM staged WHERE status <> 'ok'
