WITH made AS (
    SELECT DISTINCT b.*, s.starts_at, s.capacity, coalesce(b.cancelled_at < s.starts_at, false) AS withdrawn
    FROM class_bookings b JOIN class_schedule s ON b.session_id = s.session_id WHERE NOT s.called_off
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, withdrawn ORDER BY booked_at, booking_id) AS place,
           (SELECT count(*) FROM made e WHERE e.session_id = m.session_id AND (e.booked_at, e.booking_id) < (m.booked_at, m.booking_id)
                AND (e.cancelled_at IS NULL OR e.cancelled_at > m.booked_at)) AS active
    FROM made m
)
SELECT booking_id, session_id, member_id,
       CASE WHEN withdrawn THEN 'withdrawn' WHEN place > capacity THEN 'waitlisted' WHEN active >= capacity THEN 'promoted' ELSE 'seated' END AS status,
       CASE WHEN NOT withdrawn AND place > capacity THEN CAST(place - capacity AS INTEGER) END AS queue_position
FROM placed
