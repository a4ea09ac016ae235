SELECT checkin_id, member_id, class_name, duration_mins, "timestamp", timezone('UTC', ingest_ts) AS ingest_ts,
       join_date, checkin_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id, class_name, checkin_date ORDER BY checkin_id) AS rn
    FROM silver_checkins)
WHERE rn = 1
