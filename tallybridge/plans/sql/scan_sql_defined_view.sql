-- District totals of visits and referrals for April 2023.
SELECT
    'sql_district_visits' AS db_view, district, reported_month,
    count(*) AS n_rows, sum(n_visits)::DECIMAL(38, 0) AS total
FROM ward_visits WHERE reported_month = DATE '2023-04-01' GROUP BY ALL
UNION ALL
SELECT 'sql_referral_totals', district, issued_month, count(*), sum(n_issued)::DECIMAL(38, 0)
FROM district_referrals WHERE issued_month = DATE '2023-04-01' GROUP BY ALL
