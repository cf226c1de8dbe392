-- Records and their amounts per field account and month, disaggregated by the type of record.
SELECT
    CAST(user_id AS STRING) AS supervisory_area_uuid,
    trunc(date(ts), 'month') AS reported_month,
    event_type AS disaggregation_value,
    count(*) AS n_records,
    sum(try_cast(value AS DECIMAL(28, 2))) AS total_amount
FROM (SELECT DISTINCT event_id, user_id, ts, event_type, value FROM events)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
