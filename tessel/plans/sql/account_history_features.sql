-- Each transaction against all strictly earlier ones of its account.
WITH t AS (
    SELECT DISTINCT ON (txn_id) txn_id, account_id, txn_time, lower(trim(city)) AS city, CASE WHEN NOT isnan(amount) THEN amount END AS amount
    FROM transactions
)
SELECT a.txn_id, a.account_id,
       count(b.txn_id) FILTER (b.txn_time >= a.txn_time - INTERVAL 24 HOUR) AS txns_24h,
       coalesce(sum(b.amount) FILTER (b.txn_time >= a.txn_time - INTERVAL 24 HOUR), 0) AS amount_24h,
       avg(b.amount) FILTER (b.txn_time >= a.txn_time - INTERVAL 720 HOUR) AS avg_amount_30d,
       count(DISTINCT b.city) FILTER (b.txn_time >= a.txn_time - INTERVAL 720 HOUR) AS cities_30d,
       (epoch_us(a.txn_time) - max(epoch_us(b.txn_time))) / 1e6 AS seconds_since_last,
       CASE WHEN a.city IS NOT NULL THEN count(*) FILTER (b.city = a.city) = 0 END AS is_new_city
FROM t a LEFT JOIN t b ON b.account_id = a.account_id AND b.txn_time < a.txn_time
GROUP BY a.txn_id, a.account_id, a.txn_time, a.city
