WITH behavior AS (
    SELECT member_id, count(*) AS total_checkins,
           count(*) FILTER (WHERE dayofweek(checkin_date) NOT IN (0, 6)) AS weekday_checkins,
           count(*) FILTER (WHERE dayofweek(checkin_date) IN (0, 6)) AS weekend_checkins,
           CAST(round(CAST(CAST(count(*) / NULLIF((DATE '2025-06-30' - min(checkin_date)) / 7, 0) AS VARCHAR)
                           AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_checkins_per_week,
           CASE WHEN DATE '2025-06-30' - max(checkin_date) <= 30 THEN 1 ELSE 0 END AS active_in_last_30_days
    FROM silver_checkins GROUP BY member_id
)
SELECT m.member_id, m.join_date, m.age, m.zipcode, m.plan, m.name, m.gender, m."timestamp",
       m.age AS member_age,
       CASE WHEN m.age <= 24 THEN '<25' WHEN m.age BETWEEN 25 AND 34 THEN '25–34'
            WHEN m.age BETWEEN 35 AND 49 THEN '35–49' ELSE '50+' END AS age_group,
       CASE WHEN c.member_id IS NOT NULL THEN 1 ELSE 0 END AS is_cancelled,
       coalesce(b.active_in_last_30_days, 0) AS active_in_last_30_days,
       b.avg_checkins_per_week, b.total_checkins, b.weekday_checkins, b.weekend_checkins
FROM silver_members m
LEFT JOIN behavior b ON m.member_id = b.member_id
LEFT JOIN silver_cancellations c ON m.member_id = c.member_id
