-- The rows of all views, with their measures as text. Doubles are written out in full, or null for NaN.
WITH stacked AS (
    SELECT
        'ward_visits' AS db_view, district, district || '.' || shehia AS place,
        reported_month::VARCHAR AS month_text, disaggregation_value AS label, landed_at,
        MAP {
            'n_visits': n_visits::VARCHAR, 'n_screened': n_screened::VARCHAR,
            'n_positive': n_positive::VARCHAR, 'n_treated': n_treated::VARCHAR,
            'avg_minutes': CASE WHEN NOT isnan(avg_minutes) THEN printf('%.0f', trunc(avg_minutes)) END,
            'kits_issued': kits_issued, 'stocked_out': stocked_out::INT::VARCHAR,
            'n_dropouts': n_dropouts::VARCHAR, 'remark': remark
        } AS measures
    FROM ward_visits
    UNION ALL
    SELECT
        'ward_antenatal', district, district || '.' || shehia, reported_month, disaggregation_value, landed_at,
        MAP {
            'n_pregnancies': n_pregnancies::VARCHAR, 'n_visits': n_visits::VARCHAR,
            'n_birth_plans': n_birth_plans::VARCHAR, 'iron_packs': iron_packs::VARCHAR,
            'drop_rank': drop_rank::VARCHAR
        }
    FROM ward_antenatal
    UNION ALL
    SELECT
        'area_supervision', district, supervisory_area_uuid, reported_month::VARCHAR, NULL, landed_at,
        MAP {
            'n_workers': n_workers::VARCHAR, 'n_supervised': n_supervised::VARCHAR,
            'meeting_held': meeting_held::INT::VARCHAR,
            'quality_score': CASE WHEN NOT isnan(quality_score) THEN printf('%.0f', trunc(quality_score)) END
        }
    FROM area_supervision
    UNION ALL
    SELECT
        'district_referrals', district, district, issued_month::VARCHAR, disaggregation_value, landed_at,
        MAP {
            'n_issued': n_issued::VARCHAR, 'n_completed': n_completed::VARCHAR,
            'median_days': CASE WHEN NOT isnan(median_days) THEN printf('%.0f', trunc(median_days)) END
        }
    FROM district_referrals
)
SELECT *,
    CASE WHEN regexp_matches(month_text, '^[0-9]{4}-(0[1-9]|1[0-2])-01')
         THEN month_text[1:4] || month_text[6:7] END AS period
FROM stacked
