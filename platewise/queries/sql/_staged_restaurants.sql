-- The staging rules that both profiles share, over the rows that a profile has prepared as `listing_rows`.
-- The first two tables hold the lowest value that earns each label.
WITH rating_scale (label, lowest) AS (
    VALUES ('Excellent', 4.5), ('Very Good', 4.0), ('Good', 3.5), ('Average', 3.0)
), popularity_scale (label, lowest) AS (
    VALUES ('Very Popular', 500), ('Popular', 100), ('Well Known', 20)
), cleaned AS (
    SELECT * REPLACE (if(rating IS NULL OR isnan(rating), 0, rating) AS rating),
        coalesce(user_ratings_total, 0) AS votes
    FROM listing_rows
    WHERE name IS NOT NULL
)
SELECT city, place_id, name AS restaurant_name, rating, votes AS total_reviews_count,
    coalesce(
        (SELECT arg_max(label, lowest) FROM rating_scale WHERE rating >= lowest), if(rating > 0, 'Poor', 'Not Rated')
    ) AS rating_category,
    coalesce(
        (MAP {1: 'Budget', 2: 'Moderate', 3: 'Expensive', 4: 'Very Expensive'})[price_level], 'Not Specified'
    ) AS price_category,
    price_level, formatted_address, latitude, longitude, formatted_phone_number, website, types, primary_type,
    coalesce(
        [kind FOR kind IN ['Restaurant', 'Bar', 'Food'] IF contains(primary_type, lower(kind))][1], 'Other'
    ) AS business_category,
    coalesce(opening_hours <> '[]', false) AS has_opening_hours,
    try_cast(regexp_extract(collected_at, '^\d{4}-\d\d-\d\d[T ][\d:.]+$') AS TIMESTAMP) AS collected_at,
    data_source,
    rating >= 4 AND votes >= 100 AS is_highly_rated,
    coalesce(
        (SELECT arg_max(label, lowest) FROM popularity_scale WHERE votes >= lowest), 'Lesser Known'
    ) AS popularity_level
FROM cleaned
