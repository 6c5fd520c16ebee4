-- On-time and cancelled share of flights per airline.
WITH cf AS (
  SELECT upper(trim(flight_number)) AS flight_number, lower(trim(status)) AS status
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
)
SELECT substr(flight_number, 1, 2) AS airline_code, count(*)::BIGINT AS flights,
       avg(CASE WHEN status = 'on_time' THEN 1.0 ELSE 0.0 END) AS on_time_rate,
       avg(CASE WHEN status = 'cancelled' THEN 1.0 ELSE 0.0 END) AS cancellation_rate
FROM cf WHERE status IN ('on_time', 'delayed', 'cancelled', 'diverted')
GROUP BY 1
