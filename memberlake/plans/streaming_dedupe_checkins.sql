SELECT DISTINCT checkin_id, member_id, class_name, duration_mins, "timestamp", timezone('UTC', ingest_ts) AS ingest_ts
FROM checkins
