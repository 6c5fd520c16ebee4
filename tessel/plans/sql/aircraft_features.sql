-- Seats, size class and size code of each flight's aircraft type.
WITH cf AS (
  SELECT flight_id, upper(trim(aircraft_type)) AS aircraft_type FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
)
SELECT cf.flight_id, cf.aircraft_type, t.seats, t.size_class,
       CASE t.size_class WHEN 'regional' THEN 0 WHEN 'narrow' THEN 1 WHEN 'wide' THEN 2 END AS size_code
FROM cf LEFT JOIN aircraft_types t ON upper(trim(t.aircraft_type)) = cf.aircraft_type
