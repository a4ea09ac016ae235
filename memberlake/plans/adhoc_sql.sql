SELECT c.class_name, m.plan, count(*) AS checkins, count(DISTINCT c.member_id) AS members
FROM silver_checkins c JOIN silver_members m ON c.member_id = m.member_id
GROUP BY c.class_name, m.plan
