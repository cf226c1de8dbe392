-- Monthly activity per field account, in total and by type of record.
WITH records AS (
    SELECT event_id, user_id::VARCHAR AS supervisory_area_uuid, date_trunc('month', ts)::DATE AS reported_month,
        ts, event_type, value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT
    'sql_account_activity' AS db_view, supervisory_area_uuid, reported_month, count(*) AS n_records,
    count(DISTINCT day(ts))::INT AS n_active_days,
    count(*) FILTER (event_type = 'signup') AS n_registrations, count(*) FILTER (event_type = 'error') AS n_errors
FROM (SELECT DISTINCT * EXCLUDE (value) FROM records) GROUP BY ALL
UNION ALL BY NAME
SELECT
    'sql_records_by_type' AS db_view, supervisory_area_uuid, reported_month, event_type AS disaggregation_value,
    count(*) AS n_records, sum(try_cast(value AS DECIMAL(28, 2))) AS total_amount
FROM (SELECT DISTINCT * FROM records) GROUP BY ALL
