-- Flights cut 70/15/15 into train, validation and test by departure order, ties by flight_id.
WITH f AS (SELECT DISTINCT ON (flight_id) flight_id, departure_time FROM flights),
r AS (SELECT *, row_number() OVER (ORDER BY departure_time, flight_id) - 1 AS i, count(*) OVER () AS n FROM f)
SELECT flight_id, departure_time,
       CASE WHEN i < floor(0.70 * n) THEN 'train' WHEN i < floor(0.85 * n) THEN 'validation' ELSE 'test' END AS split
FROM r
