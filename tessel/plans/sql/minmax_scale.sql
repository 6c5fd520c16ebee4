-- Numeric transaction columns scaled to the min-max range of rows before 2024-10-01 UTC, not clipped.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
f AS (
  SELECT min(amount) AS la, max(amount) AS ha, min(age_days) AS ld, max(age_days) AS hd,
         min(hour_of_day)::DOUBLE AS lh, max(hour_of_day)::DOUBLE AS hh
  FROM t WHERE txn_time < TIMESTAMPTZ '2024-10-01 00:00:00+00'
)
SELECT txn_id,
       CASE WHEN amount IS NULL THEN NULL WHEN ha = la THEN 0.0 ELSE (amount - la) / (ha - la) END AS amount_scaled,
       CASE WHEN age_days IS NULL THEN NULL WHEN hd = ld THEN 0.0 ELSE (age_days - ld) / (hd - ld) END AS age_days_scaled,
       CASE WHEN hour_of_day IS NULL THEN NULL WHEN hh = lh THEN 0.0 ELSE (hour_of_day - lh) / (hh - lh) END AS hour_of_day_scaled
FROM t CROSS JOIN f
