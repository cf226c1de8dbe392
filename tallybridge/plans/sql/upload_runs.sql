-- Each dataset's receipts, cut at pauses of more than 30 minutes.
-- uses: attempts
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY data_set ORDER BY sent_at) + INTERVAL 30 MINUTE AS starts
    FROM attempts
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY data_set ORDER BY sent_at) AS run FROM marked
)
SELECT data_set, min(sent_at) AS started_at, max(sent_at) AS ended_at,
    count(*) FILTER (ok) AS success, count(*) FILTER (NOT ok) AS error
FROM numbered
GROUP BY data_set, run
