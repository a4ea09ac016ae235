WITH ready AS (
    SELECT DISTINCT table_name, partition_date FROM load_markers WHERE layer = 'bronze' AND success
),
todo AS (
    SELECT r.* FROM ready r
    WHERE NOT EXISTS (SELECT 1 FROM processed_loads p
                      WHERE p.table_name = r.table_name AND p.partition_date = r.partition_date)
),
raw_days AS (
    SELECT 'members' AS table_name, CAST("timestamp" AS DATE) AS partition_date FROM members
    UNION ALL SELECT 'checkins', CAST("timestamp" AS DATE) FROM checkins
    UNION ALL SELECT 'facility_usage', CAST("timestamp" AS DATE) FROM facility_usage
    UNION ALL SELECT 'retail', CAST("timestamp" AS DATE) FROM retail
    UNION ALL SELECT 'cancellations', CAST("timestamp" AS DATE) FROM cancellations
)
SELECT t.table_name, t.partition_date,
       (SELECT count(*) FROM raw_days d WHERE d.table_name = t.table_name AND d.partition_date = t.partition_date)
           AS row_count
FROM todo t
