-- The referrals issued in April 2023.
SELECT r.*, r.issued_month AS reported_month FROM district_referrals r WHERE r.issued_month = DATE '2023-04-01'
