-- The records of the CSV files in `files`, each as a map from column name to text, with missing values null.
WITH lines AS (
    SELECT path, city, file_name, generate_subscripts(records, 1) AS line, unnest(records) AS record
    FROM (SELECT *, regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+') AS records FROM files)
), fields AS (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells, {{_missing_tokens}} AS missing
    FROM lines
)
SELECT body.path, body.city, body.file_name,
    map_concat(
        MAP {'collected_at': '2024-07-01 00:00:00', 'data_source': 'places'},
        map(head.cells, [
            if(list_contains(body.missing, value), NULL, value)
            FOR value IN list_resize(body.cells, len(head.cells))
        ])
    ) AS cell
FROM fields AS body
JOIN fields AS head ON head.path = body.path AND head.line = 1
WHERE body.line > 1
