SELECT usage_id, member_id, duration_mins, "timestamp", facility
FROM facility_usage WHERE CAST("timestamp" AS DATE) = DATE '2025-06-02'
