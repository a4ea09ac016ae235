-- Silver tables over the raw views (members, checkins, facility_usage, retail,
-- cancellations), as common table expressions every report query can use.
WITH silver_members AS (
    SELECT member_id, CAST("timestamp" AS DATE) AS join_date, age, zipcode, plan, name, gender, "timestamp"
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY member_id
            ORDER BY "timestamp" ASC NULLS FIRST, plan ASC NULLS FIRST, name ASC NULLS FIRST,
                     zipcode ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST) AS rn
        FROM members
        WHERE member_id > 0)
    WHERE rn = 1
),
silver_checkins AS (
    SELECT c.checkin_id, c.member_id, c.class_name, c.duration_mins, c."timestamp", c.ingest_ts,
           m.join_date, c."timestamp" AS checkin_date
    FROM checkins c JOIN silver_members m ON c.member_id = m.member_id
    WHERE c."timestamp" >= m.join_date
),
silver_facility_usage AS (
    SELECT f.usage_id, f.member_id, f.duration_mins, f."timestamp", f.facility, m.join_date,
           CAST(f."timestamp" AS DATE) AS facility_usage_date
    FROM facility_usage f JOIN silver_members m ON f.member_id = m.member_id
    WHERE f.duration_mins > 10 AND CAST(f."timestamp" AS DATE) >= m.join_date
),
silver_retail AS (
    SELECT r.purchase_id, r.member_id, r."timestamp", r.product_name, r.price, r.sku, r.receipt_time,
           m.join_date, r."timestamp" AS retail_date
    FROM retail r JOIN silver_members m ON r.member_id = m.member_id
    WHERE r.price > 1 AND r."timestamp" >= m.join_date
),
silver_cancellations AS (
    SELECT cancel_id, member_id, reason, "timestamp", join_date, "timestamp" AS cancellation_date
    FROM (
        SELECT c.*, m.join_date,
               row_number() OVER (PARTITION BY c.member_id ORDER BY c."timestamp", c.cancel_id) AS rn
        FROM cancellations c JOIN silver_members m ON c.member_id = m.member_id
        WHERE c."timestamp" >= m.join_date)
    WHERE rn = 1
),
silver_retail_purchases AS (
    SELECT purchase_id, member_id, "timestamp", product_name, price,
           CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month
    FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, "timestamp", product_name ORDER BY purchase_id) AS rn
        FROM retail)
    WHERE rn = 1 AND price > 0
)
