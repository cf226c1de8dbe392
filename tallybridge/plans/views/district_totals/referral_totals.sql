-- Referrals issued per district and month.
-- refresh: by month
SELECT district, issued_month, count(*) AS n_rows, sum(CAST(n_issued AS DECIMAL(38, 0))) AS total
FROM district_referrals
GROUP BY district, issued_month
