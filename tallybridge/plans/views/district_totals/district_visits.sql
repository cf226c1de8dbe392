-- Household visits per district and month.
-- refresh: by month
SELECT district, reported_month, count(*) AS n_rows, sum(CAST(n_visits AS DECIMAL(38, 0))) AS total
FROM ward_visits
GROUP BY district, reported_month
