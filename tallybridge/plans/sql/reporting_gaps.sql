-- Runs of months without a report.
-- uses: view_rows, org_lookup_keys
WITH dated AS (
    SELECT db_view, place, strptime(period, '%Y%m') AS month, max(month) OVER (PARTITION BY db_view) AS latest
    FROM view_rows WHERE period IS NOT NULL
), reports AS (
    SELECT DISTINCT db_view, org_unit, latest, month FROM dated JOIN org_lookup_keys ON lookup_key = place
), silent AS (
    SELECT db_view, org_unit, latest, unnest(generate_series(min(month), latest, INTERVAL 1 MONTH)) AS month
    FROM reports GROUP BY db_view, org_unit, latest
    EXCEPT
    SELECT * FROM reports
)
SELECT db_view, org_unit, strftime(min(month), '%Y%m') AS first_period, strftime(max(month), '%Y%m') AS last_period,
    count(*)::INT AS n_months, bool_or(month = latest) AS ongoing
FROM (
    SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY db_view, org_unit ORDER BY month) AS run
    FROM silent
)
GROUP BY db_view, org_unit, run
