-- The first and last Thursday run that send each period.
-- uses: view_rows
WITH days AS (
    SELECT period, unnest(range(
        strptime(period, '%Y%m') + INTERVAL 1 MONTH, strptime(period, '%Y%m') + INTERVAL 2 MONTH, INTERVAL 1 DAY
    )) + INTERVAL '8 hours 28 minutes' AS moment
    FROM (SELECT DISTINCT period FROM view_rows WHERE period IS NOT NULL)
)
SELECT period, min(moment) AS first_run, max(moment) AS last_run
FROM days WHERE dayname(moment) = 'Thursday' GROUP BY ALL
