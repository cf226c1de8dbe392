-- The wards that reported, per district and month.
-- uses: run_times, wards
WITH visits AS (
    SELECT place, period, landed_at FROM view_rows WHERE db_view = 'ward_visits'
), expected AS (
    SELECT *, district || '.' || lookup AS place FROM wards, run_times WHERE period IN (SELECT period FROM visits)
)
SELECT district, period, count(DISTINCT org_unit) AS n_expected,
    count(DISTINCT org_unit) FILTER (landed_at IS NOT NULL) AS n_reported,
    count(DISTINCT org_unit) FILTER (landed_at <= first_run) AS n_on_time,
    n_reported / n_expected AS completeness
FROM expected LEFT JOIN visits USING (place, period)
GROUP BY district, period
