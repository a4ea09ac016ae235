SELECT CAST(month(checkin_date) AS INTEGER) AS month, count(DISTINCT member_id) AS monthly_active_members
FROM silver_checkins GROUP BY 1
