SELECT *, failed_check IS NULL AS published FROM (
    SELECT *, CASE WHEN activity_date > DATE '2025-06-30' THEN 'future_date'
                   WHEN unknown_members * 10 > row_count THEN 'unknown_members'
                   WHEN valid_rows = 0 THEN 'no_valid_rows' END AS failed_check
    FROM (
        SELECT f.table_name, f.activity_date, count(*) AS row_count,
               count(*) FILTER (WHERE m.member_id IS NULL) AS unknown_members,
               count(*) FILTER (WHERE f.sound AND f.activity_date >= m.join_date) AS valid_rows
        FROM (
            SELECT 'checkins' AS table_name, member_id, CAST("timestamp" AS DATE) AS activity_date, true AS sound FROM checkins
            UNION ALL SELECT 'facility_usage', member_id, CAST("timestamp" AS DATE), duration_mins > 10 FROM facility_usage
            UNION ALL SELECT 'retail', member_id, CAST("timestamp" AS DATE), price > 1 FROM retail
            UNION ALL SELECT 'cancellations', member_id, CAST("timestamp" AS DATE), true FROM cancellations
        ) f LEFT JOIN silver_members m ON f.member_id = m.member_id
        GROUP BY f.table_name, f.activity_date
    )
)
