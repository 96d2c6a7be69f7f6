-- The failures that correct models can have. The form of `record` is open, so it is left out.
WITH listings AS {{stg_restaurants}}, reviews AS {{stg_reviews}}, mart AS {{mart_top_restaurants}},
offending_rows AS (
    SELECT 'stg_restaurants' AS table_name, place_id, restaurant_name, unnest([
        if(place_id IS NULL, 'not_null place_id', NULL),
        if(abs(latitude) > 90, 'between latitude', NULL),
        if(abs(longitude) > 180, 'between longitude', NULL)
    ]) AS rule
    FROM listings
    UNION ALL
    SELECT 'stg_reviews', place_id, restaurant_name, if(place_id IS NULL, 'not_null place_id', 'relationship place_id')
    FROM reviews ANTI JOIN listings USING (place_id)
    UNION ALL
    SELECT 'mart_top_restaurants', place_id, restaurant_name, unnest([
        if(place_id IS NULL, 'not_null place_id', NULL),
        if(rating NOT BETWEEN 0 AND 5, 'between rating', NULL),
        if(quality_score NOT BETWEEN 0 AND 100, 'between quality_score', NULL)
    ])
    FROM mart
), value_counts AS (
    SELECT 'stg_restaurants' AS table_name, 'unique place_id' AS rule, place_id, count(place_id) AS n_rows
    FROM listings GROUP BY place_id
    UNION ALL
    SELECT 'stg_restaurants', 'unique_combination place_id+data_source', place_id, count(*)
    FROM listings GROUP BY place_id, data_source
    UNION ALL
    SELECT 'stg_reviews', 'unique_combination place_id+author_name+review_text+review_timestamp', place_id, count(*)
    FROM reviews GROUP BY place_id, author_name, review_text, review_timestamp
    UNION ALL
    SELECT 'mart_top_restaurants', 'unique place_id', place_id, count(place_id) FROM mart GROUP BY place_id
    UNION ALL
    SELECT 'mart_top_restaurants', 'unique_combination place_id', place_id, count(*) FROM mart GROUP BY place_id
)
SELECT table_name, split_part(rule, ' ', 1) AS check_name, split_part(rule, ' ', 2) AS column_name,
    place_id, restaurant_name, coalesce(n_rows, 1) AS n_rows
FROM (
    SELECT * FROM offending_rows WHERE rule IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM value_counts WHERE n_rows > 1
)
