WITH spend AS (SELECT member_id, sum(price) AS spend FROM silver_retail GROUP BY 1)
SELECT m.plan, count(*) AS members, count(s.spend) AS buyers,
       CAST(coalesce(sum(s.spend), 0) AS DECIMAL(16, 2)) AS revenue,
       CAST(coalesce(sum(s.spend), 0) AS DOUBLE) / count(*) AS revenue_per_member
FROM silver_members m LEFT JOIN spend s ON m.member_id = s.member_id
GROUP BY m.plan
