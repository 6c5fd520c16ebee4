-- City and merchant type numbered alphabetically over fit-row values; unseen values and nulls get -1.
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
fit AS (SELECT * FROM t WHERE txn_time < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
cc AS (SELECT city AS v, (row_number() OVER (ORDER BY city) - 1)::INT AS code FROM (SELECT DISTINCT city FROM fit WHERE city IS NOT NULL)),
mc AS (SELECT merchant_type AS v, (row_number() OVER (ORDER BY merchant_type) - 1)::INT AS code
       FROM (SELECT DISTINCT merchant_type FROM fit WHERE merchant_type IS NOT NULL))
SELECT t.txn_id, coalesce(cc.code, -1)::INT AS city_code, coalesce(mc.code, -1)::INT AS merchant_type_code
FROM t LEFT JOIN cc ON cc.v = t.city LEFT JOIN mc ON mc.v = t.merchant_type
