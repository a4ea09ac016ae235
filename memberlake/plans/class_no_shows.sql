WITH seats AS (
    SELECT s.class_name, s.instructor, NOT EXISTS (
        SELECT 1 FROM checkins c WHERE c.member_id = r.member_id AND c."timestamp" = CAST(s.starts_at AS DATE)
            AND lower(trim(c.class_name)) = lower(trim(s.class_name))) AS missed
    FROM (${class_rosters}) r JOIN class_schedule s ON r.session_id = s.session_id
    WHERE r.status IN ('seated', 'promoted') AND r.member_id IS NOT NULL
)
SELECT class_name, instructor, count(*) AS seats, count(*) FILTER (WHERE missed) AS no_shows, count(*) FILTER (WHERE missed) / count(*) AS no_show_rate
FROM seats GROUP BY 1, 2
