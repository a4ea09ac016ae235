-- Rows and NULL counts per column of the five raw tables, with each column's declared Spark type.
SELECT 'members' AS table_name, 'member_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("member_id") AS null_count FROM members
UNION ALL
SELECT 'members' AS table_name, 'age' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count("age") AS null_count FROM members
UNION ALL
SELECT 'members' AS table_name, 'timestamp' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count("timestamp") AS null_count FROM members
UNION ALL
SELECT 'members' AS table_name, 'zipcode' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("zipcode") AS null_count FROM members
UNION ALL
SELECT 'members' AS table_name, 'plan' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("plan") AS null_count FROM members
UNION ALL
SELECT 'members' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("name") AS null_count FROM members
UNION ALL
SELECT 'members' AS table_name, 'gender' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("gender") AS null_count FROM members
UNION ALL
SELECT 'checkins' AS table_name, 'checkin_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("checkin_id") AS null_count FROM checkins
UNION ALL
SELECT 'checkins' AS table_name, 'member_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("member_id") AS null_count FROM checkins
UNION ALL
SELECT 'checkins' AS table_name, 'class_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("class_name") AS null_count FROM checkins
UNION ALL
SELECT 'checkins' AS table_name, 'duration_mins' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count("duration_mins") AS null_count FROM checkins
UNION ALL
SELECT 'checkins' AS table_name, 'timestamp' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count("timestamp") AS null_count FROM checkins
UNION ALL
SELECT 'checkins' AS table_name, 'ingest_ts' AS column_name, 'timestamp' AS data_type, count(*) AS row_count, count(*) - count("ingest_ts") AS null_count FROM checkins
UNION ALL
SELECT 'facility_usage' AS table_name, 'usage_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("usage_id") AS null_count FROM facility_usage
UNION ALL
SELECT 'facility_usage' AS table_name, 'member_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("member_id") AS null_count FROM facility_usage
UNION ALL
SELECT 'facility_usage' AS table_name, 'duration_mins' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count("duration_mins") AS null_count FROM facility_usage
UNION ALL
SELECT 'facility_usage' AS table_name, 'timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS row_count, count(*) - count("timestamp") AS null_count FROM facility_usage
UNION ALL
SELECT 'facility_usage' AS table_name, 'facility' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("facility") AS null_count FROM facility_usage
UNION ALL
SELECT 'retail' AS table_name, 'purchase_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("purchase_id") AS null_count FROM retail
UNION ALL
SELECT 'retail' AS table_name, 'member_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("member_id") AS null_count FROM retail
UNION ALL
SELECT 'retail' AS table_name, 'timestamp' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count("timestamp") AS null_count FROM retail
UNION ALL
SELECT 'retail' AS table_name, 'product_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("product_name") AS null_count FROM retail
UNION ALL
SELECT 'retail' AS table_name, 'price' AS column_name, 'decimal(6,2)' AS data_type, count(*) AS row_count, count(*) - count("price") AS null_count FROM retail
UNION ALL
SELECT 'retail' AS table_name, 'sku' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("sku") AS null_count FROM retail
UNION ALL
SELECT 'retail' AS table_name, 'receipt_time' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("receipt_time") AS null_count FROM retail
UNION ALL
SELECT 'cancellations' AS table_name, 'cancel_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("cancel_id") AS null_count FROM cancellations
UNION ALL
SELECT 'cancellations' AS table_name, 'member_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count("member_id") AS null_count FROM cancellations
UNION ALL
SELECT 'cancellations' AS table_name, 'timestamp' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count("timestamp") AS null_count FROM cancellations
UNION ALL
SELECT 'cancellations' AS table_name, 'reason' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count("reason") AS null_count FROM cancellations
