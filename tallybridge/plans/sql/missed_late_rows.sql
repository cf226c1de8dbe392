-- Rows by the run that first sees them.
-- uses: run_times
SELECT db_view, district, period,
    count(*) FILTER (landed_at <= first_run) AS n_first_run,
    count(*) FILTER (landed_at > first_run AND landed_at <= last_run) AS n_later_runs,
    count(*) FILTER (landed_at > last_run) AS n_missed,
    max(landed_at) AS last_landed_at
FROM view_rows JOIN run_times USING (period)
GROUP BY ALL
