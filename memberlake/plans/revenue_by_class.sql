SELECT s.class_name, CAST(date_trunc('month', s.starts_at) AS DATE) AS month, count(r.booking_id) AS seats,
       CAST(coalesce(sum(s.fee) FILTER (WHERE r.booking_id IS NOT NULL), 0) AS DECIMAL(16, 2)) AS revenue
FROM class_schedule s
LEFT JOIN (SELECT * FROM (${class_rosters}) WHERE status IN ('seated', 'promoted')) r ON r.session_id = s.session_id
WHERE NOT s.called_off GROUP BY 1, 2
