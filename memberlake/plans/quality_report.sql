SELECT table_name, rule, CAST(rows AS BIGINT) AS rows, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'members' AS table_name, rule, rows, violations FROM (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE member_id IS NULL) AS key_not_null,
           count(*) FILTER (WHERE member_id <= 0) AS key_positive,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM members WHERE member_id IS NOT NULL GROUP BY member_id) WHERE n > 1) AS key_unique,
           count(*) FILTER (WHERE age IS NULL) AS age_missing
    FROM members
) UNPIVOT (violations FOR rule IN (key_not_null, key_positive, key_unique, age_missing))
UNION ALL
SELECT 'checkins' AS table_name, rule, rows, violations FROM (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE f.member_id IS NULL) AS key_not_null,
           count(*) FILTER (WHERE f.member_id <= 0) AS key_positive,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM checkins WHERE checkin_id IS NOT NULL GROUP BY checkin_id) WHERE n > 1) AS key_unique,
           count(*) FILTER (WHERE f.member_id > 0 AND m.member_id IS NULL) AS known_member,
           count(*) FILTER (WHERE m.member_id IS NOT NULL AND CAST(f."timestamp" AS DATE) < m.join_date) AS before_join
    FROM checkins f LEFT JOIN silver_members m ON f.member_id = m.member_id
) UNPIVOT (violations FOR rule IN (key_not_null, key_positive, key_unique, known_member, before_join))
UNION ALL
SELECT 'facility_usage' AS table_name, rule, rows, violations FROM (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE f.member_id IS NULL) AS key_not_null,
           count(*) FILTER (WHERE f.member_id <= 0) AS key_positive,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM facility_usage WHERE usage_id IS NOT NULL GROUP BY usage_id) WHERE n > 1) AS key_unique,
           count(*) FILTER (WHERE f.member_id > 0 AND m.member_id IS NULL) AS known_member,
           count(*) FILTER (WHERE m.member_id IS NOT NULL AND CAST(f."timestamp" AS DATE) < m.join_date) AS before_join,
           count(*) FILTER (WHERE f.duration_mins IS NULL OR f.duration_mins <= 10) AS short_visit
    FROM facility_usage f LEFT JOIN silver_members m ON f.member_id = m.member_id
) UNPIVOT (violations FOR rule IN (key_not_null, key_positive, key_unique, known_member, before_join, short_visit))
UNION ALL
SELECT 'retail' AS table_name, rule, rows, violations FROM (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE f.member_id IS NULL) AS key_not_null,
           count(*) FILTER (WHERE f.member_id <= 0) AS key_positive,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM retail WHERE purchase_id IS NOT NULL GROUP BY purchase_id) WHERE n > 1) AS key_unique,
           count(*) FILTER (WHERE f.member_id > 0 AND m.member_id IS NULL) AS known_member,
           count(*) FILTER (WHERE m.member_id IS NOT NULL AND CAST(f."timestamp" AS DATE) < m.join_date) AS before_join,
           count(*) FILTER (WHERE f.price IS NULL OR f.price <= 0) AS price_not_positive
    FROM retail f LEFT JOIN silver_members m ON f.member_id = m.member_id
) UNPIVOT (violations FOR rule IN (key_not_null, key_positive, key_unique, known_member, before_join, price_not_positive))
UNION ALL
SELECT 'cancellations' AS table_name, rule, rows, violations FROM (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE f.member_id IS NULL) AS key_not_null,
           count(*) FILTER (WHERE f.member_id <= 0) AS key_positive,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cancellations WHERE cancel_id IS NOT NULL GROUP BY cancel_id) WHERE n > 1) AS key_unique,
           count(*) FILTER (WHERE f.member_id > 0 AND m.member_id IS NULL) AS known_member,
           count(*) FILTER (WHERE m.member_id IS NOT NULL AND CAST(f."timestamp" AS DATE) < m.join_date) AS before_join
    FROM cancellations f LEFT JOIN silver_members m ON f.member_id = m.member_id
) UNPIVOT (violations FOR rule IN (key_not_null, key_positive, key_unique, known_member, before_join))
)
