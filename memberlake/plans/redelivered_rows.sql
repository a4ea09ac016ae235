SELECT 'members' AS table_name, member_id AS source_id, count(*) AS copies,
           count(DISTINCT t) = 1 AS identical
    FROM members t WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
UNION ALL
SELECT 'checkins' AS table_name, checkin_id AS source_id, count(*) AS copies,
           count(DISTINCT t) = 1 AS identical
    FROM checkins t WHERE checkin_id IS NOT NULL GROUP BY checkin_id HAVING count(*) > 1
UNION ALL
SELECT 'facility_usage' AS table_name, usage_id AS source_id, count(*) AS copies,
           count(DISTINCT t) = 1 AS identical
    FROM facility_usage t WHERE usage_id IS NOT NULL GROUP BY usage_id HAVING count(*) > 1
UNION ALL
SELECT 'retail' AS table_name, purchase_id AS source_id, count(*) AS copies,
           count(DISTINCT t) = 1 AS identical
    FROM retail t WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING count(*) > 1
UNION ALL
SELECT 'cancellations' AS table_name, cancel_id AS source_id, count(*) AS copies,
           count(DISTINCT t) = 1 AS identical
    FROM cancellations t WHERE cancel_id IS NOT NULL GROUP BY cancel_id HAVING count(*) > 1
