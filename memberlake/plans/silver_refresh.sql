SELECT layer, table_name, row_count FROM (
    SELECT 'silver' AS layer, 'members' AS table_name, (SELECT count(*) FROM silver_members) AS row_count
    UNION ALL SELECT 'silver', 'checkins', (SELECT count(*) FROM silver_checkins)
    UNION ALL SELECT 'silver', 'facility_usage', (SELECT count(*) FROM silver_facility_usage)
    UNION ALL SELECT 'silver', 'retail', (SELECT count(*) FROM silver_retail)
    UNION ALL SELECT 'silver', 'cancellations', (SELECT count(*) FROM silver_cancellations)
    UNION ALL SELECT 'silver', 'retail_purchases', (SELECT count(*) FROM silver_retail_purchases)
)
