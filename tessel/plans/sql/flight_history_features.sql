WITH r AS (SELECT DISTINCT flight_id, epoch_us(ingested_at) AS landed, origin, destination, via_airport, departure_time, lower(trim(status)) AS status,
                  CASE WHEN NOT isnan(actual_delay_mins) THEN actual_delay_mins END AS delay,
                  CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak' WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
                       WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket
           FROM flights),
latest AS (SELECT *, date_trunc('day', departure_time) AS day FROM r QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY landed DESC) = 1),
days AS (SELECT DISTINCT day FROM latest),
known AS (SELECT day, r.* FROM days JOIN r ON r.departure_time < day AND landed < epoch_us(day)
          QUALIFY row_number() OVER (PARTITION BY day, flight_id ORDER BY landed DESC) = 1),
origins AS (SELECT day, origin, time_bucket, count(*) AS n, avg(delay) AS delay, avg(CASE WHEN status = 'cancelled' THEN 1.0 ELSE 0.0 END) AS rate
            FROM known GROUP BY ALL),
routes AS (SELECT day, origin, destination, via_airport, count(*) AS n, avg(delay) AS delay, avg(CASE WHEN status = 'on_time' THEN 1.0 ELSE 0.0 END) AS rate
           FROM known GROUP BY ALL)
SELECT flight_id, l.time_bucket, coalesce(o.n, 0) AS origin_flights, o.delay AS origin_avg_delay, o.rate AS origin_cancellation_rate,
       CASE WHEN l.via_airport IS NOT NULL THEN coalesce(r.n, 0) END AS route_flights, r.delay AS route_avg_delay, r.rate AS route_on_time_rate
FROM latest l LEFT JOIN origins o ON o.day = l.day AND o.origin = l.origin AND o.time_bucket = l.time_bucket
LEFT JOIN routes r ON r.day = l.day AND r.origin = l.origin AND r.destination = l.destination AND r.via_airport = l.via_airport
