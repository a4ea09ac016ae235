WITH paid AS (${paid_dues}),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM paid),
firsts AS (SELECT member_id, min(month) AS first FROM paid WHERE collected <> 0 GROUP BY 1),
pairs AS (
    SELECT m.month, f.first, coalesce(now.collected, 0) AS now, coalesce(before.collected, 0) AS before
    FROM months m CROSS JOIN firsts f
    LEFT JOIN paid now ON now.member_id = f.member_id AND now.month = m.month
    LEFT JOIN paid before ON before.member_id = f.member_id AND before.month = m.month - INTERVAL 1 MONTH
)
SELECT month, CAST(sum(before) AS DECIMAL(16, 2)) AS opening,
       CAST(coalesce(sum(now) FILTER (WHERE month = first), 0) AS DECIMAL(16, 2)) AS new_dues,
       CAST(coalesce(sum(now) FILTER (WHERE month > first AND before = 0), 0) AS DECIMAL(16, 2)) AS returned,
       CAST(coalesce(sum(now - before) FILTER (WHERE before <> 0 AND now > before), 0) AS DECIMAL(16, 2)) AS expansion,
       CAST(coalesce(sum(before - now) FILTER (WHERE now <> 0 AND now < before), 0) AS DECIMAL(16, 2)) AS contraction,
       CAST(coalesce(sum(before) FILTER (WHERE now = 0), 0) AS DECIMAL(16, 2)) AS lost, CAST(sum(now) AS DECIMAL(16, 2)) AS closing
FROM pairs GROUP BY month
