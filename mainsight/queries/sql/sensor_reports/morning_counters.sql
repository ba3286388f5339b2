-- Each channel's first counter from 08:00 to before 08:15 of a day, and that of the next calendar day.
-- Uses: point_readings
WITH mornings AS (
    SELECT * FROM point_readings
    WHERE counter IS NOT NULL AND read_at::TIME >= '08:00' AND read_at::TIME < '08:15'
    QUALIFY read_at = min(read_at) OVER (PARTITION BY point_code, channel, reading_day)
)
SELECT m.point_code, m.channel, m.reading_day, m.source_code, m.counter AS counter_08h,
    n.counter AS next_counter_08h, n.counter - m.counter AS day_volume, m.kind, m.is_active
FROM mornings m
LEFT JOIN mornings n ON n.point_code = m.point_code AND n.channel = m.channel AND n.reading_day = m.reading_day + 1
