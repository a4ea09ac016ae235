WITH firsts AS (SELECT member_id, min(checkin_date) AS first_day FROM silver_checkins GROUP BY 1)
SELECT m.plan, count(*) AS members, count(f.first_day) AS activated,
       CAST(avg(f.first_day - m.join_date) AS DOUBLE) AS avg_days_to_first,
       count(*) FILTER (WHERE f.first_day - m.join_date <= 7) AS activated_within_7_days
FROM silver_members m LEFT JOIN firsts f ON m.member_id = f.member_id
WHERE m.join_date IS NOT NULL
GROUP BY m.plan
