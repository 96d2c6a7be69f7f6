WITH chosen AS (
    SELECT city,
        min(file_name) FILTER (entity = 'restaurants') AS restaurants_file,
        min(file_name) FILTER (entity = 'reviews') AS reviews_file
    FROM {{_chosen_files}}
    GROUP BY city
)
SELECT city, restaurants_file, reviews_file,
    restaurants_file IS NOT NULL AND reviews_file IS NOT NULL AS loadable,
    coalesce(restaurants_file[len('restaurants_'):] = reviews_file[len('reviews_'):], false) AS same_run
FROM (SELECT DISTINCT city FROM snapshot_files)
LEFT JOIN chosen USING (city)
