SELECT layer, table_name, row_count FROM (
    SELECT 'gold' AS layer, 'checkin_behavior' AS table_name, (SELECT count(DISTINCT member_id) FROM silver_checkins) AS row_count
    UNION ALL SELECT 'gold', 'member_retention', (SELECT count(*) FROM silver_members)
    UNION ALL SELECT 'gold', 'features_churn', (SELECT count(*) FROM silver_members)
    UNION ALL SELECT 'gold', 'monthly_active_members', (SELECT count(DISTINCT month(checkin_date)) FROM silver_checkins)
    UNION ALL SELECT 'gold', 'most_popular_amenities',
        (SELECT count(*) FROM (SELECT DISTINCT month(checkin_date), class_name FROM silver_checkins))
    UNION ALL SELECT 'gold', 'facility_usage_by_demo',
        (SELECT count(*) FROM (SELECT DISTINCT f.facility, m.gender,
            CASE WHEN m.age <= 24 THEN 1 WHEN m.age BETWEEN 25 AND 34 THEN 2 WHEN m.age BETWEEN 35 AND 49 THEN 3 ELSE 4 END
            FROM silver_facility_usage f LEFT JOIN silver_members m ON f.member_id = m.member_id))
    UNION ALL SELECT 'gold', 'facility_usage_by_time',
        (SELECT count(*) FROM (SELECT DISTINCT facility, dayname(facility_usage_date), hour("timestamp") FROM silver_facility_usage))
    UNION ALL SELECT 'gold', 'retail_revenue_by_demo',
        (SELECT count(*) FROM (SELECT DISTINCT r.product_name, m.gender,
            CASE WHEN m.age <= 24 THEN 1 WHEN m.age BETWEEN 25 AND 34 THEN 2 WHEN m.age BETWEEN 35 AND 49 THEN 3 ELSE 4 END
            FROM silver_retail r LEFT JOIN silver_members m ON r.member_id = m.member_id))
    UNION ALL SELECT 'gold', 'retail_revenue_daily', (SELECT count(DISTINCT "timestamp") FROM silver_retail)
    UNION ALL SELECT 'gold', 'retail_revenue_by_product', (SELECT count(DISTINCT product_name) FROM silver_retail)
    UNION ALL SELECT 'gold', 'retail_revenue_by_member', (SELECT count(DISTINCT member_id) FROM silver_retail)
    UNION ALL SELECT 'gold', 'retail_revenue_by_day_product',
        (SELECT count(*) FROM (SELECT DISTINCT "timestamp", product_name FROM silver_retail))

)
