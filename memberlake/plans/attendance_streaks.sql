WITH days AS (SELECT DISTINCT member_id, checkin_date FROM silver_checkins),
islands AS (
    SELECT member_id, checkin_date,
           checkin_date - CAST(row_number() OVER (PARTITION BY member_id ORDER BY checkin_date) AS INTEGER) AS island
    FROM days
),
runs AS (
    SELECT member_id, min(checkin_date) AS start_day, max(checkin_date) AS end_day, count(*) AS length
    FROM islands GROUP BY member_id, island
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY length DESC, start_day ASC) AS rn FROM runs
)
SELECT r.member_id, CAST(r.length AS INTEGER) AS longest_streak_days, r.start_day AS longest_streak_start,
       CAST(coalesce((SELECT max(c.length) FROM runs c WHERE c.member_id = r.member_id AND c.end_day = DATE '2025-06-30'), 0)
            AS INTEGER) AS current_streak_days
FROM ranked r WHERE rn = 1
