-- The ward visits that belong to a month.
SELECT * FROM ward_visits WHERE day(reported_month) = 1
