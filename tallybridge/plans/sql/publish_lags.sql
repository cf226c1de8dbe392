-- Each arrival of ward visits with the first accepted upload within 14 days.
-- uses: view_rows, org_lookup_keys, attempts, load_element_map
WITH arrivals AS (
    SELECT DISTINCT org_unit, period, landed_at
    FROM view_rows JOIN org_lookup_keys ON lookup_key = place
    WHERE db_view = 'ward_visits' AND period IS NOT NULL
), uploads AS (
    SELECT org_unit, period, sent_at FROM attempts JOIN load_element_map USING (data_set)
    WHERE ok AND map_key = 'ward_visits__n_visits'
)
SELECT a.org_unit, a.period, landed_at, min(sent_at) AS published_at,
    (epoch_us(min(sent_at)) - epoch_us(landed_at)) // 1000000 AS lag_seconds
FROM arrivals a
LEFT JOIN uploads u ON u.org_unit = a.org_unit AND u.period = a.period
    AND sent_at BETWEEN landed_at AND landed_at + INTERVAL 14 DAY
GROUP BY a.org_unit, a.period, landed_at
