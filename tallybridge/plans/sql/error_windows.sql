-- Failures in ten-minute windows that start every five minutes.
-- uses: attempts
SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) - back AS window_start, count(*) AS n_requests,
    count(*) FILTER (NOT ok) AS n_errors, count(*) FILTER (http_status IS NULL) AS n_no_reply,
    avg((NOT ok)::INT) AS error_rate
FROM (SELECT *, unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS back FROM attempts)
GROUP BY ALL
