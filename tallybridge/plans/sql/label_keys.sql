-- The matching key of every label and combo name, and of the default label.
-- uses: view_rows
WITH labels AS (
    SELECT label FROM view_rows WHERE label IS NOT NULL UNION SELECT combo FROM option_combos UNION SELECT 'default'
), rewritten AS (
    SELECT label,
        lower(label)
            .regexp_replace('default(.+)|(.+)default', '\1\2', 'g')
            .regexp_replace('(\p{Nd}+)\P{Nd}+(\p{Nd}+)?[\s\p{Z}]*(year|mon|week|day)[\pL\pN_]+', '\1-\2\3', 'g')
            .regexp_replace('(\p{Nd}+)\P{Nd}*(trimester).*', '\1_\2', 'g') AS text
    FROM labels
)
SELECT label,
    coalesce(array_to_string(list_sort([
        regexp_replace(token, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FOR token IN string_split(text, ',') IF token != ''
    ]), ','), '') AS combo_key
FROM rewritten
