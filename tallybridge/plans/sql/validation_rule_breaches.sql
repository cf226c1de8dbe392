-- Counts that exceed the count that should contain them.
-- uses: view_rows
SELECT db_view, place, period, label,
    measure, measures[measure]::BIGINT AS value, limit_measure, measures[limit_measure]::BIGINT AS limit_value
FROM view_rows
JOIN (VALUES
    ('ward_visits', 'n_screened', 'n_visits'),
    ('ward_visits', 'n_positive', 'n_screened'),
    ('ward_visits', 'n_treated', 'n_positive'),
    ('ward_antenatal', 'n_birth_plans', 'n_pregnancies'),
    ('area_supervision', 'n_supervised', 'n_workers'),
    ('district_referrals', 'n_completed', 'n_issued')
) rules(db_view, measure, limit_measure) USING (db_view)
WHERE value > limit_value
