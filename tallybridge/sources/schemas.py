"""Declared schemas of the input tables."""

VIEW_SCHEMAS = {
    "ward_visits": """
        district STRING, shehia STRING, reported_month DATE, disaggregation_value STRING,
        n_visits BIGINT, n_screened INT, n_positive INT, n_treated INT, avg_minutes DOUBLE,
        kits_issued STRING, stocked_out BOOLEAN, n_dropouts INT, remark STRING,
        landed_at TIMESTAMP_NTZ""",
    "ward_antenatal": """
        district STRING, shehia STRING, reported_month STRING, disaggregation_value STRING,
        n_pregnancies BIGINT, n_visits INT, n_birth_plans INT, iron_packs DECIMAL(12,2),
        drop_rank INT, landed_at TIMESTAMP_NTZ""",
    "area_supervision": """
        supervisory_area_uuid STRING, district STRING, reported_month DATE, n_workers INT,
        n_supervised INT, meeting_held BOOLEAN, quality_score DOUBLE, landed_at TIMESTAMP_NTZ""",
    "district_referrals": """
        district STRING, issued_month DATE, disaggregation_value STRING, n_issued BIGINT,
        n_completed BIGINT, median_days DOUBLE, landed_at TIMESTAMP_NTZ""",
}

TABLE_SCHEMAS = {
    "element_map": """
        sheet_row BIGINT, db_view STRING, db_column STRING, element_id STRING, dataset_id STRING,
        dataset_name STRING, name STRING, short_name STRING, is_new STRING,
        disaggregation STRING""",
    "element_template": "record_no BIGINT, body STRING",
    "org_units": """
        org_unit STRING, lookup STRING, level INT, parent_id STRING,
        ancestors ARRAY<STRUCT<name: STRING>>""",
    "option_combos": "category_option_combo STRING, combo STRING, category_combo STRING",
    "category_combos": "category_combo STRING, combo_name STRING",
    "metadata_docs": "doc_id STRING, kind STRING, body STRING",
    "place_aliases": "alias_id BIGINT, written_as STRING, stands_for STRING, approved BOOLEAN",
    "upload_receipts": """
        receipt_id BIGINT, data_set STRING, org_unit STRING, period STRING, sent_at TIMESTAMP_NTZ,
        elapsed_ms INT, http_status INT, body STRING, error STRING""",
    "server_values": """
        org_unit STRING, period STRING, data_element STRING, category_option_combo STRING,
        value BIGINT, stored_by STRING, last_updated TIMESTAMP_NTZ, remark STRING""",
}

# Fields required for a sheet row to define a column mapping.
MAPPING_COLUMNS = ["db_view", "db_column", "element_id", "dataset_id"]
# Key columns of a stored value and of an upload payload, respectively.
CELL_KEY_COLUMNS = ["org_unit", "period", "data_element", "category_option_combo"]
PAYLOAD = ["data_set", "org_unit", "period"]
