WITH files AS (
    SELECT * FROM {{_chosen_files}} QUALIFY count(*) OVER (PARTITION BY city) = 2 AND entity = 'reviews'
)
SELECT * EXCLUDE (path, file_name) FROM {{_csv_reviews}}
