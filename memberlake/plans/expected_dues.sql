SELECT h.member_id, m.month, CAST(coalesce((
           SELECT arg_max(p.monthly_fee, p.valid_from) FROM plan_prices p WHERE lower(trim(p.plan)) = h.plan AND p.valid_from <= m.month), 0) AS DECIMAL(16, 2)) AS expected
FROM (${member_plan_history}) h
JOIN (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month) m
    ON h.valid_from <= m.month AND (h.valid_to IS NULL OR m.month < h.valid_to)
LEFT JOIN silver_cancellations c ON c.member_id = h.member_id
WHERE c.cancellation_date IS NULL OR c.cancellation_date >= m.month
