SELECT CAST(month(checkin_date) AS INTEGER) AS month, class_name, count(*) AS checkin_count
FROM silver_checkins GROUP BY 1, 2
