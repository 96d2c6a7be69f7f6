WITH files AS (
    SELECT * FROM snapshot_files WHERE regexp_full_match(file_name, 'reviews_(standard|diverse)_\d{8}_\d{6}\.csv')
)
SELECT path,
    split_part(file_name, '_', 2) AS family,
    try_strptime(file_name[-19:-5], '%Y%m%d_%H%M%S') AS snapshot_ts,
    * EXCLUDE (path, file_name)
FROM {{_csv_reviews}}
WHERE snapshot_ts IS NOT NULL
