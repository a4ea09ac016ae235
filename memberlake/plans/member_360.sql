WITH stats AS (
    SELECT member_id, max(checkin_date) AS last_checkin_date, count(*) AS total_checkins
    FROM silver_checkins GROUP BY 1
),
visits AS (SELECT member_id, count(*) AS n, sum(duration_mins) AS minutes FROM silver_facility_usage GROUP BY 1),
spend AS (SELECT member_id, sum(price) AS spend FROM silver_retail GROUP BY 1)
SELECT m.member_id, m.plan, m.join_date, s.total_checkins, s.last_checkin_date,
       CASE WHEN DATE '2025-06-30' - s.last_checkin_date <= 30 THEN 1 ELSE 0 END AS active_in_last_30_days,
       CAST(coalesce(v.n, 0) AS BIGINT) AS facility_visits, CAST(coalesce(v.minutes, 0) AS BIGINT) AS facility_minutes,
       CAST(coalesce(p.spend, 0) AS DECIMAL(16, 2)) AS total_spend,
       CASE WHEN c.member_id IS NOT NULL THEN 1 ELSE 0 END AS is_cancelled,
       c.cancellation_date, c.reason
FROM silver_members m
LEFT JOIN stats s ON m.member_id = s.member_id
LEFT JOIN visits v ON m.member_id = v.member_id
LEFT JOIN spend p ON m.member_id = p.member_id
LEFT JOIN silver_cancellations c ON m.member_id = c.member_id
