WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), lowered AS (
    SELECT doc_id, item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM texts
), split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered
), items AS (
    SELECT item_id, words, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT DISTINCT item_id, words[place:place + 12] AS passage FROM items
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE doc_id IS NOT NULL
), stretches AS (
    SELECT doc_id, place, list(word) OVER ahead AS stretch
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), candidates AS MATERIALIZED (
    SELECT doc_id, place, width, stretch[1:width] AS passage
    FROM stretches JOIN (SELECT DISTINCT len(passage) AS width FROM windows) ON width <= len(stretch)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM candidates JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
