WITH owed AS (
    SELECT e.*, sum(expected) OVER (PARTITION BY e.member_id ORDER BY month) - coalesce(p.paid, 0) AS short
    FROM (${expected_dues}) e LEFT JOIN (SELECT member_id, sum(collected) AS paid FROM (${paid_dues}) GROUP BY 1) p ON e.member_id = p.member_id
),
opened AS (SELECT member_id, month, greatest(least(short, expected), 0) AS part, DATE '2025-06-30' - month AS age FROM owed)
SELECT member_id, min(month) AS oldest_month, CAST(sum(part) AS DECIMAL(16, 2)) AS total_due,
       CAST(coalesce(sum(part) FILTER (WHERE age <= 30), 0) AS DECIMAL(16, 2)) AS due_30,
       CAST(coalesce(sum(part) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(16, 2)) AS due_60,
       CAST(coalesce(sum(part) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(16, 2)) AS due_90,
       CAST(coalesce(sum(part) FILTER (WHERE age > 90), 0) AS DECIMAL(16, 2)) AS due_older
FROM opened WHERE part > 0 GROUP BY member_id
