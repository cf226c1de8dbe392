-- Quarterly and yearly totals.
-- uses: monthly_cells
SELECT org_unit, data_element, span AS period, period_type,
    sum(value)::DECIMAL(38, 0) AS total, count(DISTINCT month)::INT AS n_months
FROM (
    SELECT org_unit, data_element, value, period AS month, unnest(['year', 'quarter']) AS period_type,
        unnest([period[1:4], period[1:4] || 'Q' || quarter(strptime(period, '%Y%m'))]) AS span
    FROM monthly_cells
)
GROUP BY ALL
