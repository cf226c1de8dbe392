-- One line per payload in the log.
-- uses: attempts
SELECT data_set, org_unit, period, count(*) AS n_attempts, count(*) FILTER (NOT ok) AS n_failures,
    min(sent_at) AS first_sent_at, min(turn) FILTER (ok) AS attempts_to_success,
    (epoch_us(min(sent_at) FILTER (ok)) - epoch_us(min(sent_at))) // 1000000 AS seconds_to_success,
    arg_max(ok, turn) AS delivered
FROM attempts
GROUP BY ALL
