-- All views side by side.
-- uses: view_rows, org_lookup_keys, label_combos
WITH keys AS (
    SELECT DISTINCT place, month_text, c_label AS label,
        {org_unit: org_unit, category_option_combo: category_option_combo, period: period} AS key
    FROM (SELECT *, coalesce(label, 'default') AS c_label FROM view_rows WHERE period IS NOT NULL)
    JOIN org_lookup_keys ON lookup_key = place
    LEFT JOIN label_combos c ON c.label = c_label
), v AS (
    SELECT * FROM ward_visits JOIN keys ON place = district || '.' || shehia
        AND month_text = reported_month::VARCHAR AND label = coalesce(disaggregation_value, 'default')
), a AS (
    SELECT * FROM ward_antenatal JOIN keys ON place = district || '.' || shehia
        AND month_text = reported_month AND label = coalesce(disaggregation_value, 'default')
), s AS (
    SELECT * FROM area_supervision JOIN keys ON place = supervisory_area_uuid
        AND month_text = reported_month::VARCHAR AND label = 'default'
), r AS (
    SELECT * FROM district_referrals JOIN keys ON place = district
        AND month_text = issued_month::VARCHAR AND label = coalesce(disaggregation_value, 'default')
)
SELECT
    unnest(key),
    v.n_visits AS ward_visits__n_visits, n_screened AS ward_visits__n_screened,
    n_positive AS ward_visits__n_positive, n_treated AS ward_visits__n_treated,
    avg_minutes AS ward_visits__avg_minutes, kits_issued AS ward_visits__kits_issued,
    stocked_out AS ward_visits__stocked_out, remark AS ward_visits__remark,
    n_pregnancies AS ward_antenatal__n_pregnancies, a.n_visits AS ward_antenatal__n_visits,
    n_birth_plans AS ward_antenatal__n_birth_plans, iron_packs AS ward_antenatal__iron_packs,
    n_workers AS area_supervision__n_workers, n_supervised AS area_supervision__n_supervised,
    meeting_held AS area_supervision__meeting_held, quality_score AS area_supervision__quality_score,
    n_issued AS district_referrals__n_issued, n_completed AS district_referrals__n_completed,
    median_days AS district_referrals__median_days
FROM v FULL JOIN a USING (key) FULL JOIN s USING (key) FULL JOIN r USING (key)
