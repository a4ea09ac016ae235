WITH compared AS (
    SELECT coalesce(e.member_id, p.member_id) AS member_id, coalesce(e.month, p.month) AS month,
           CAST(coalesce(expected, 0) AS DECIMAL(16, 2)) AS expected, CAST(coalesce(collected, 0) AS DECIMAL(16, 2)) AS collected
    FROM (${expected_dues}) e FULL JOIN (${paid_dues}) p ON e.member_id = p.member_id AND e.month = p.month
)
SELECT *, CASE WHEN expected = 0 THEN 'not_due' WHEN collected = 0 THEN 'unpaid' WHEN collected < expected THEN 'short' ELSE 'over' END AS issue
FROM compared WHERE expected <> collected
