SELECT place_id, city, restaurant_name, author_name, author_url, language, profile_photo_url, rating,
    relative_time_description, text, time, collected_at, data_source
FROM (
    SELECT city, rating, time,
        CASE WHEN NOT list_contains({{_missing_tokens}}, COLUMNS(* EXCLUDE (city, rating, time)))
            THEN COLUMNS(* EXCLUDE (city, rating, time))
        END
    FROM raw_reviews
)
