SELECT * FROM (
    SELECT checkin_id, member_id, class_name, duration_mins, "timestamp", timezone('UTC', ingest_ts) AS ingest_ts,
           (epoch_us(ingest_ts) - epoch_us(CAST("timestamp" AS TIMESTAMP))) / 3600000000.0 AS lateness_hours
    FROM checkins)
WHERE lateness_hours > 72
