SELECT * FROM (
SELECT 'checkins' AS table_name, f.checkin_id AS source_id, f.member_id, CAST(f."timestamp" AS DATE) AS event_date,
           CASE WHEN f.member_id IS NULL THEN 'null_member'
                WHEN f.member_id <= 0 THEN 'bad_key'
                WHEN m.member_id IS NULL THEN 'unknown_member'
                WHEN m.join_date IS NULL THEN 'unknown_join_date'
                WHEN CAST(f."timestamp" AS DATE) < m.join_date THEN 'before_join'
           END AS reason
    FROM checkins f LEFT JOIN silver_members m ON f.member_id = m.member_id
UNION ALL
SELECT 'facility_usage' AS table_name, f.usage_id AS source_id, f.member_id, CAST(f."timestamp" AS DATE) AS event_date,
           CASE WHEN f.member_id IS NULL THEN 'null_member'
                WHEN f.member_id <= 0 THEN 'bad_key'
                WHEN m.member_id IS NULL THEN 'unknown_member'
                WHEN m.join_date IS NULL THEN 'unknown_join_date'
                WHEN CAST(f."timestamp" AS DATE) < m.join_date THEN 'before_join'
                WHEN f.duration_mins IS NULL OR f.duration_mins <= 10 THEN 'short_visit'
           END AS reason
    FROM facility_usage f LEFT JOIN silver_members m ON f.member_id = m.member_id
UNION ALL
SELECT 'retail' AS table_name, f.purchase_id AS source_id, f.member_id, CAST(f."timestamp" AS DATE) AS event_date,
           CASE WHEN f.member_id IS NULL THEN 'null_member'
                WHEN f.member_id <= 0 THEN 'bad_key'
                WHEN m.member_id IS NULL THEN 'unknown_member'
                WHEN m.join_date IS NULL THEN 'unknown_join_date'
                WHEN CAST(f."timestamp" AS DATE) < m.join_date THEN 'before_join'
                WHEN f.price IS NULL OR f.price <= 1 THEN 'low_price'
           END AS reason
    FROM retail f LEFT JOIN silver_members m ON f.member_id = m.member_id
UNION ALL
SELECT 'cancellations' AS table_name, f.cancel_id AS source_id, f.member_id, CAST(f."timestamp" AS DATE) AS event_date,
           CASE WHEN f.member_id IS NULL THEN 'null_member'
                WHEN f.member_id <= 0 THEN 'bad_key'
                WHEN m.member_id IS NULL THEN 'unknown_member'
                WHEN m.join_date IS NULL THEN 'unknown_join_date'
                WHEN CAST(f."timestamp" AS DATE) < m.join_date THEN 'before_join'
           END AS reason
    FROM cancellations f LEFT JOIN silver_members m ON f.member_id = m.member_id
) WHERE reason IS NOT NULL
