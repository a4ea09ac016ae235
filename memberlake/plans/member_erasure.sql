SELECT r.layer, r.table_name, count(g.member_id) AS erased_rows, count(*) - count(g.member_id) AS kept_rows
FROM (
    SELECT 'bronze' AS layer, 'members' AS table_name, member_id FROM members
    UNION ALL SELECT 'bronze', 'checkins', member_id FROM checkins
    UNION ALL SELECT 'bronze', 'facility_usage', member_id FROM facility_usage
    UNION ALL SELECT 'bronze', 'retail', member_id FROM retail
    UNION ALL SELECT 'bronze', 'cancellations', member_id FROM cancellations
    UNION ALL SELECT 'silver', 'members', member_id FROM silver_members
    UNION ALL SELECT 'silver', 'checkins', member_id FROM silver_checkins
    UNION ALL SELECT 'silver', 'facility_usage', member_id FROM silver_facility_usage
    UNION ALL SELECT 'silver', 'retail', member_id FROM silver_retail
    UNION ALL SELECT 'silver', 'cancellations', member_id FROM silver_cancellations
    UNION ALL SELECT 'silver', 'retail_purchases', member_id FROM silver_retail_purchases
    UNION ALL SELECT DISTINCT 'gold', 'checkin_behavior', member_id FROM silver_checkins
    UNION ALL SELECT 'gold', 'member_retention', member_id FROM silver_members
    UNION ALL SELECT 'gold', 'features_churn', member_id FROM silver_members
    UNION ALL SELECT DISTINCT 'gold', 'retail_revenue_by_member', member_id FROM silver_retail
) r LEFT JOIN (
    SELECT c.member_id FROM silver_cancellations c
    WHERE c.cancellation_date <= DATE '2025-04-30' AND NOT EXISTS (
        SELECT 1 FROM members m WHERE m.member_id = c.member_id AND CAST(m."timestamp" AS DATE) > c.cancellation_date)
) g ON r.member_id = g.member_id
GROUP BY r.layer, r.table_name
