WITH f AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1),
delays AS (SELECT origin, destination, via_airport AS via, avg(actual_delay_mins) AS delay,
                  CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak' WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
                       WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket
           FROM f WHERE via_airport IS NOT NULL AND actual_delay_mins IS NOT NULL AND NOT isnan(actual_delay_mins) GROUP BY ALL),
least AS (SELECT origin, destination, time_bucket, min(delay) AS best_delay FROM delays GROUP BY ALL),
best AS (SELECT l.*, min(via) AS best_via FROM least l JOIN delays d USING (origin, destination, time_bucket)
         WHERE delay <= best_delay + 1e-9 GROUP BY ALL),
asked AS (SELECT DISTINCT log_id, origin, destination, via_rank1 AS via,
                 CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak' WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
                      WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket
          FROM prediction_logs)
SELECT origin, destination, time_bucket, count(*) AS suggestions, best_via, best_delay,
       avg(CASE WHEN delay <= best_delay + 1e-9 THEN 1.0 ELSE 0.0 END) AS optimal_share,
       avg(CASE WHEN delay <= best_delay + 1e-9 THEN 0.0 ELSE delay - best_delay END) AS mean_regret_mins
FROM asked JOIN delays USING (origin, destination, time_bucket, via) JOIN best USING (origin, destination, time_bucket)
GROUP BY origin, destination, time_bucket, best_via, best_delay
