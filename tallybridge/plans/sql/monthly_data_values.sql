-- The data values of April 2023.
-- uses: backfill_data_values
SELECT * FROM backfill_data_values WHERE period = '202304'
