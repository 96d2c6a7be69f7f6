-- The best snapshot file of each city and entity.
SELECT *, split_part(file_name, '_', 1) AS entity
FROM snapshot_files
WHERE regexp_matches(file_name, '^(restaurants|reviews)_(diverse|standard)_') AND ends_with(file_name, '.csv')
QUALIFY row_number() OVER (
    PARTITION BY city, entity ORDER BY split_part(file_name, '_', 2), modified_at DESC, file_name, path
) = 1
