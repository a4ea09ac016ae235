WITH spans AS (
    SELECT lower(regexp_replace(m.plan, '^\s+|\s+$', '', 'g')) AS plan, m.join_date,
           CASE WHEN c.cancellation_date <= DATE '2025-06-30' THEN c.cancellation_date END AS leaves
    FROM silver_members m LEFT JOIN silver_cancellations c ON c.member_id = m.member_id WHERE m.join_date <= DATE '2025-06-30'
),
observed AS (
    SELECT plan, greatest(join_date, DATE '2025-03-23') - join_date AS start, coalesce(leaves, DATE '2025-06-30') - join_date AS stop, leaves IS NOT NULL AS gone
    FROM spans WHERE leaves IS NULL OR leaves >= DATE '2025-03-23'
),
steps AS (
    SELECT e.plan, e.tenure, count(*) AS at_risk, count(*) FILTER (WHERE o.gone AND o.stop = e.tenure) AS cancelled
    FROM (SELECT DISTINCT plan, stop AS tenure FROM observed WHERE gone) e JOIN observed o ON o.plan = e.plan AND e.tenure BETWEEN o.start AND o.stop
    GROUP BY 1, 2
)
SELECT plan, CAST(tenure AS INTEGER) AS tenure_days, at_risk, cancelled,
       (SELECT product(1 - p.cancelled / p.at_risk) FROM steps p WHERE p.plan = s.plan AND p.tenure <= s.tenure) AS survival
FROM steps s
