SELECT table_name, partition_date, count(*) AS row_count FROM (
    SELECT 'members' AS table_name, CAST("timestamp" AS DATE) AS partition_date FROM members
    UNION ALL SELECT 'checkins', CAST("timestamp" AS DATE) FROM checkins
    UNION ALL SELECT 'facility_usage', CAST("timestamp" AS DATE) FROM facility_usage
    UNION ALL SELECT 'retail', CAST("timestamp" AS DATE) FROM retail
    UNION ALL SELECT 'cancellations', CAST("timestamp" AS DATE) FROM cancellations
) GROUP BY 1, 2
