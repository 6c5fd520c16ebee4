-- The prediction log after filling outcomes from flights departing from two days before the latest departure's date.
WITH cut AS (SELECT max(departure_time) AS a, date_trunc('day', max(departure_time)) - INTERVAL 2 DAY AS c FROM flights),
cf AS (
  SELECT upper(trim(flight_number)) AS fn, departure_time, lower(trim(status)) AS st, via_airport,
         CASE WHEN isnan(actual_delay_mins) THEN NULL ELSE actual_delay_mins END AS delay
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1
),
src AS (SELECT fn, departure_time, via_airport, delay FROM cf, cut WHERE departure_time >= cut.c AND st <> 'cancelled' AND via_airport IS NOT NULL),
j AS (
  SELECT l.*, s.via_airport AS s_via, s.delay AS s_delay, l.actual_via_chosen IS NULL AND s.via_airport IS NOT NULL AS hit
  FROM prediction_logs l LEFT JOIN src s ON s.fn = l.flight_number AND s.departure_time = l.departure_time
)
SELECT log_id, flight_number, departure_time, via_rank1, predicted_at,
       CASE WHEN hit THEN s_via ELSE actual_via_chosen END AS actual_via_chosen,
       CASE WHEN hit THEN s_delay ELSE actual_delay_mins END AS actual_delay_mins,
       CASE WHEN hit THEN via_rank1 = s_via ELSE customer_accepted END AS customer_accepted,
       CASE WHEN hit THEN timezone('UTC', (SELECT a FROM cut)) ELSE outcome_recorded_at END AS outcome_recorded_at
FROM j
