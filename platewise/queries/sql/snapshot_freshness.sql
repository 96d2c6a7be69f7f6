SELECT city,
    count(*) FILTER (is_data AND modified_at > TIMESTAMP '2024-06-30') AS recent_files,
    max(modified_at) FILTER (is_data) AS newest_modified_at,
    if(recent_files > 0, 'fresh', 'warning') AS status
FROM (SELECT *, regexp_matches(file_name, '\.(csv|json)$') AS is_data FROM snapshot_files)
GROUP BY city
