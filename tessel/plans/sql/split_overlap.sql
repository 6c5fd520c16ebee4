-- Customers with trips both before and from 2024-10-01 UTC, with distinct trip counts per period.
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
p AS (
  SELECT customer_id,
         count(DISTINCT trip_id) FILTER (WHERE started_at < TIMESTAMPTZ '2024-10-01 00:00:00+00') AS train_trips,
         count(DISTINCT trip_id) FILTER (WHERE started_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00') AS test_trips
  FROM t GROUP BY customer_id
)
SELECT customer_id, train_trips::BIGINT AS train_trips, test_trips::BIGINT AS test_trips FROM p
WHERE train_trips > 0 AND test_trips > 0
