SELECT CAST(row_number() OVER (ORDER BY checkin_date DESC, checkin_id ASC) AS INTEGER) AS position,
       checkin_id, member_id, class_name, duration_mins, "timestamp", timezone('UTC', ingest_ts) AS ingest_ts,
       join_date, checkin_date
FROM (SELECT * FROM silver_checkins ORDER BY checkin_date DESC, checkin_id ASC LIMIT 50)
