WITH t AS (SELECT purchase_id, receipt_time, trim(receipt_time) AS s FROM retail)
SELECT purchase_id, receipt_time,
       CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%SZ')
            WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(s, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(s, '\d{14}') THEN try_strptime(s, '%Y%m%d%H%M%S')
       END AS receipt_ts
FROM t
