WITH in_range AS (
    SELECT member_id, CAST(date_trunc('week', checkin_date) AS DATE) AS week_start
    FROM silver_checkins WHERE checkin_date BETWEEN DATE '2025-03-17' AND DATE '2025-06-30'
),
weekly AS (SELECT member_id, week_start, count(*) AS week_checkins FROM in_range GROUP BY 1, 2),
firsts AS (SELECT member_id, min(week_start) AS first_week FROM weekly GROUP BY 1),
grid AS (
    SELECT f.member_id, CAST(w.week_start AS DATE) AS week_start
    FROM firsts f, LATERAL (SELECT unnest(generate_series(f.first_week, DATE '2025-06-30', INTERVAL 7 DAY)) AS week_start) w
),
series AS (
    SELECT g.member_id, g.week_start, coalesce(w.week_checkins, 0) AS week_checkins
    FROM grid g LEFT JOIN weekly w ON g.member_id = w.member_id AND g.week_start = w.week_start
)
SELECT member_id, week_start, CAST(week_checkins AS BIGINT) AS week_checkins,
       CAST(avg(week_checkins) OVER (PARTITION BY member_id ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS avg_4_weeks
FROM series
