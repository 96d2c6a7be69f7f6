WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id,
        unnest([words[start:start + 12] FOR start IN generate_series(1, greatest(len(words) - 12, 1))]) AS words
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split WHERE doc_id IS NOT NULL
), stretches AS (
    SELECT doc_id, start, longest[:size] AS words
    FROM (
        SELECT *, list(word) OVER ahead AS longest
        FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), (SELECT DISTINCT len(words) AS size FROM windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(words))) AS hit FROM stretches JOIN windows USING (words)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
