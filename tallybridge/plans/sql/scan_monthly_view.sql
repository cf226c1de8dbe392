-- The ward visits of April 2023.
SELECT * FROM ward_visits WHERE reported_month = DATE '2023-04-01'
