WITH seats AS (
    SELECT s.session_id, count(*) FILTER (WHERE r.status IN ('seated', 'promoted')) AS taken, count(*) FILTER (WHERE r.status = 'waitlisted') AS waitlisted
    FROM class_schedule s LEFT JOIN (${class_rosters}) r ON r.session_id = s.session_id WHERE NOT s.called_off GROUP BY s.session_id
)
SELECT s.class_name, CAST(hour(s.starts_at) AS INTEGER) AS hour, count(*) AS sessions, CAST(sum(s.capacity) AS BIGINT) AS seats,
       CAST(sum(t.taken) AS BIGINT) AS taken, CAST(sum(t.waitlisted) AS BIGINT) AS waitlisted,
       count(*) FILTER (WHERE t.waitlisted > 0) AS sessions_with_waitlist, sum(t.taken) / nullif(sum(s.capacity), 0) AS fill_rate
FROM class_schedule s JOIN seats t ON s.session_id = t.session_id GROUP BY 1, 2
