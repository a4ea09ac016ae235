SELECT checkin_date AS activity_date, count(DISTINCT member_id) AS active_members
FROM silver_checkins GROUP BY 1
