-- Silver flights: the latest record per flight, normalised, kept only when its status and airport codes are valid.
WITH cf AS (
  SELECT flight_id, upper(trim(flight_number)) AS flight_number, origin, destination, via_airport, aircraft_type,
         departure_time, lower(trim(status)) AS status,
         CASE WHEN isnan(actual_delay_mins) THEN NULL ELSE actual_delay_mins END AS actual_delay_mins,
         CASE WHEN isnan(taxi_out_mins) THEN NULL ELSE taxi_out_mins END AS taxi_out_mins, gates_in_use, ingested_at
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
)
SELECT * FROM cf
WHERE status IN ('on_time', 'delayed', 'cancelled', 'diverted')
  AND origin IN (SELECT airport_code FROM airports) AND destination IN (SELECT airport_code FROM airports)
  AND origin <> destination
  AND (via_airport IS NULL OR (via_airport IN (SELECT airport_code FROM airports) AND via_airport <> origin AND via_airport <> destination))
