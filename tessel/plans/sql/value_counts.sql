-- Count and share of each value of city, merchant_type and is_fraud, null as its own value.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
long AS (
  SELECT 'city' AS column_name, city AS value FROM t
  UNION ALL SELECT 'merchant_type', merchant_type FROM t
  UNION ALL SELECT 'is_fraud', CAST(is_fraud AS VARCHAR) FROM t
)
SELECT column_name, value, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM t)::DOUBLE AS share
FROM long GROUP BY column_name, value
