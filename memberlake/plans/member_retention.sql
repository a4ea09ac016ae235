WITH stats AS (
    SELECT member_id, min(checkin_date) AS first_checkin_date, max(checkin_date) AS last_checkin_date,
           count(*) AS total_checkins
    FROM silver_checkins GROUP BY member_id
),
base AS (
    SELECT m.*, s.first_checkin_date, s.last_checkin_date, s.total_checkins,
           CAST(DATE '2025-06-30' - s.last_checkin_date AS INTEGER) AS days_since_last_checkin,
           CAST(DATE '2025-06-30' - s.first_checkin_date AS INTEGER) AS days_since_first_checkin,
           c.member_id IS NOT NULL AS cancelled
    FROM silver_members m
    LEFT JOIN stats s ON m.member_id = s.member_id
    LEFT JOIN silver_cancellations c ON m.member_id = c.member_id
),
weeks AS (
    SELECT *, CASE WHEN days_since_first_checkin < 7 THEN 1.0 ELSE days_since_first_checkin / 7 END AS weeks_active
    FROM base
)
SELECT member_id, join_date, age, zipcode, plan, name, gender, "timestamp",
       first_checkin_date, last_checkin_date, total_checkins, days_since_last_checkin, days_since_first_checkin,
       CAST(weeks_active AS DOUBLE) AS weeks_active,
       CAST(round(CAST(CAST(CAST(total_checkins / weeks_active AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
           AS avg_checkins_per_week,
       CASE WHEN days_since_last_checkin <= 30 THEN 1 ELSE 0 END AS active_in_last_30_days,
       CASE WHEN cancelled THEN 1 ELSE 0 END AS is_cancelled
FROM weeks
