WITH days AS (SELECT DISTINCT member_id, checkin_date FROM silver_checkins),
gaps AS (
    SELECT member_id, checkin_date,
           checkin_date - lag(checkin_date) OVER (PARTITION BY member_id ORDER BY checkin_date) AS gap
    FROM days
)
SELECT member_id, count(*) AS visit_days, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS longest_gap_days,
       CAST(DATE '2025-06-30' - max(checkin_date) AS INTEGER) AS days_since_last_visit
FROM gaps GROUP BY member_id
