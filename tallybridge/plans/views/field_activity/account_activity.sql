-- What each field account recorded per month. An account stands for a supervisory area, and a
-- record that was synchronized twice counts once.
SELECT
    CAST(user_id AS STRING) AS supervisory_area_uuid,
    trunc(date(ts), 'month') AS reported_month,
    count(*) AS n_records,
    bit_count(bit_or(shiftleft(1L, day(ts)))) AS n_active_days,
    count_if(event_type = 'signup') AS n_registrations,
    count_if(event_type = 'error') AS n_errors
FROM (SELECT DISTINCT event_id, user_id, ts, event_type FROM events)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
