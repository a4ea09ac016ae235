SELECT member_id, CAST(date_trunc('month', due_month) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(16, 2)) AS collected
FROM (SELECT DISTINCT * FROM membership_dues) WHERE status = 'paid' AND member_id IS NOT NULL GROUP BY 1, 2
