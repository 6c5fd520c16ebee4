-- Numeric transaction columns standardised with mean and population deviation of rows before 2024-10-01 UTC.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
f AS (
  SELECT avg(amount) AS ma, coalesce(nullif(stddev_pop(amount), 0), 1) AS sa,
         avg(age_days) AS md, coalesce(nullif(stddev_pop(age_days), 0), 1) AS sd,
         avg(hour_of_day) AS mh, coalesce(nullif(stddev_pop(hour_of_day), 0), 1) AS sh
  FROM t WHERE txn_time < TIMESTAMPTZ '2024-10-01 00:00:00+00'
)
SELECT txn_id, (amount - ma) / sa AS amount_scaled, (age_days - md) / sd AS age_days_scaled,
       (hour_of_day - mh) / sh AS hour_of_day_scaled
FROM t CROSS JOIN f
