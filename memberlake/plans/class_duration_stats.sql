SELECT class_name, count(*) AS checkins, count(DISTINCT member_id) AS members,
       min(duration_mins) AS min_duration, max(duration_mins) AS max_duration,
       CAST(avg(duration_mins) AS DOUBLE) AS avg_duration, CAST(sum(duration_mins) AS BIGINT) AS total_minutes
FROM silver_checkins GROUP BY class_name
