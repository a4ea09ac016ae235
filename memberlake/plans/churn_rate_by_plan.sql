SELECT m.plan, count(*) AS members, count(c.cancel_id) AS cancelled, count(c.cancel_id) / count(*) AS churn_rate
FROM silver_members m LEFT JOIN silver_cancellations c ON m.member_id = c.member_id
GROUP BY m.plan
