SELECT s.snapshot_date, m.member_id,
       (SELECT h.plan FROM (${member_plan_history}) h WHERE h.member_id = m.member_id AND h.valid_from <= s.snapshot_date
            AND (h.valid_to IS NULL OR s.snapshot_date < h.valid_to)) AS plan,
       CAST(s.snapshot_date - m.join_date AS INTEGER) AS tenure_days,
       (SELECT count(*) FROM silver_checkins a WHERE a.member_id = m.member_id AND a.checkin_date BETWEEN s.snapshot_date - 27 AND s.snapshot_date) AS checkins_28d,
       (SELECT count(*) FROM silver_facility_usage a WHERE a.member_id = m.member_id
            AND a.facility_usage_date BETWEEN s.snapshot_date - 27 AND s.snapshot_date) AS facility_visits_28d,
       CAST(coalesce((SELECT sum(price) FROM silver_retail a WHERE a.member_id = m.member_id
            AND a.retail_date BETWEEN s.snapshot_date - 27 AND s.snapshot_date), 0) AS DECIMAL(16, 2)) AS spend_28d,
       CAST(s.snapshot_date - (SELECT max(checkin_date) FROM silver_checkins a WHERE a.member_id = m.member_id
            AND a.checkin_date <= s.snapshot_date) AS INTEGER) AS days_since_checkin,
       CASE WHEN c.cancellation_date <= s.snapshot_date + 28 THEN 1 ELSE 0 END AS cancelled_28d
FROM silver_members m
CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2025-04-20', DATE '2025-06-01', INTERVAL 7 DAY)) AS DATE) AS snapshot_date) s
LEFT JOIN silver_cancellations c ON c.member_id = m.member_id
WHERE m.join_date <= s.snapshot_date AND (c.cancellation_date IS NULL OR c.cancellation_date > s.snapshot_date)
