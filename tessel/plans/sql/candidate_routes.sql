-- Distinct vias flown per origin and destination, most flown first (ties by via).
WITH gold_route AS (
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
v AS (SELECT origin, destination, via_airport, max(route_flight_frequency) AS max_frequency FROM gold_route GROUP BY 1, 2, 3)
SELECT origin, destination, via_airport, max_frequency::BIGINT AS max_frequency,
       row_number() OVER (PARTITION BY origin, destination ORDER BY max_frequency DESC, via_airport)::INT AS candidate_rank
FROM v
