-- Calendar features of each flight's local departure time.
WITH f AS (SELECT DISTINCT flight_id, departure_time FROM flights),
h AS (SELECT DISTINCT holiday_date FROM holiday_calendar)
SELECT flight_id,
       CASE WHEN hour(departure_time) BETWEEN 5 AND 9 THEN 'morning_peak'
            WHEN hour(departure_time) BETWEEN 10 AND 14 THEN 'midday'
            WHEN hour(departure_time) BETWEEN 15 AND 19 THEN 'evening_peak' ELSE 'off_peak' END AS time_bucket,
       hour(departure_time)::INT AS hour, (isodow(departure_time) - 1)::INT AS weekday,
       month(departure_time)::INT AS month,
       CASE WHEN isodow(departure_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN month(departure_time) IN (12, 1, 2) THEN 0 WHEN month(departure_time) IN (3, 4, 5) THEN 1
            WHEN month(departure_time) IN (6, 7, 8) THEN 2 ELSE 3 END AS season,
       CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS is_holiday,
       sin(2 * pi() * hour(departure_time) / 24) AS hour_sin, cos(2 * pi() * hour(departure_time) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(departure_time) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(departure_time) - 1) / 7) AS day_cos
FROM f LEFT JOIN h ON h.holiday_date = departure_time::DATE
