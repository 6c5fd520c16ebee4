WITH t AS (SELECT DISTINCT trip_id, customer_id, customer_accepted, rerouted,
                  CAST(date_trunc('month', make_timestamp(epoch_us(started_at))) AS DATE) AS month FROM trips),
grid AS (SELECT customer_id, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), (SELECT CAST(max(month) AS TIMESTAMP) FROM t), INTERVAL 1 MONTH)) AS DATE) AS month
         FROM t GROUP BY customer_id),
counts AS (SELECT g.customer_id, g.month, count(t.trip_id) AS trips, count(*) FILTER (WHERE NOT customer_accepted) AS ignored,
                  count(*) FILTER (WHERE rerouted) AS rerouted, count(customer_accepted) AS answered
           FROM grid g LEFT JOIN t ON t.customer_id = g.customer_id AND t.month = g.month GROUP BY ALL)
SELECT customer_id, month, trips, ignored, rerouted, ignored / nullif(answered, 0) AS ignored_share,
       trips - lag(trips) OVER (PARTITION BY customer_id ORDER BY month) AS trips_change
FROM counts
