WITH stats AS (SELECT member_id, max(checkin_date) AS last_checkin_date FROM silver_checkins GROUP BY 1)
SELECT m.member_id, m.plan, m.join_date, s.last_checkin_date,
       CAST(DATE '2025-06-30' - s.last_checkin_date AS INTEGER) AS days_since_last_checkin
FROM silver_members m
LEFT JOIN stats s ON m.member_id = s.member_id
LEFT JOIN silver_cancellations c ON m.member_id = c.member_id
WHERE c.member_id IS NULL AND NOT coalesce(DATE '2025-06-30' - s.last_checkin_date <= 30, false)
