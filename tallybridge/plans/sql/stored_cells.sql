-- Each of the server's cells once.
SELECT DISTINCT org_unit, period, data_element, category_option_combo, value, last_updated FROM server_values
