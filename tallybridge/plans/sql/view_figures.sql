-- One row per view row and measure, with its text and the whole number that it gives, if any.
-- uses: view_rows
WITH texts AS (
    SELECT * EXCLUDE (measures), unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS text
    FROM view_rows
)
SELECT *, db_view || '__' || measure AS map_key,
    CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]*)? *')
         THEN try_cast(trim(split_part(text, '.', 1)) AS BIGINT)
         WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(trunc(try_cast(trim(text) AS DECIMAL(38, 18))) AS BIGINT) END AS value
FROM texts
