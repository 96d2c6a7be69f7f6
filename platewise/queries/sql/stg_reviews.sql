SELECT city, place_id, restaurant_name, coalesce(author_name, 'Anonymous') AS author_name, rating,
    ['Very Negative', 'Negative', 'Neutral', 'Positive', 'Excellent'][rating] AS sentiment_category,
    ['Negative', 'Negative', 'Neutral', 'Positive', 'Positive'][rating] AS sentiment_simple,
    coalesce(text, '') AS review_text,
    length(review_text)::INT AS review_length,
    coalesce([
        size.key FOR size IN map_entries(MAP {'Detailed': 200, 'Medium': 50, 'Short': 0}) IF review_length > size.value
    ][1], 'Empty') AS review_length_category,
    time AS review_timestamp,
    relative_time_description,
    coalesce([
        age[2] FOR age IN [['day', 'Recent'], ['week', 'This Week'], ['month', 'This Month'], ['year', 'This Year']]
        IF contains(relative_time_description, age[1])
    ][1], 'Old') AS review_age_category,
    review_length >= 50 AS is_detailed_review,
    rating IN (1, 5) AS is_extreme_rating,
    try_cast(regexp_extract(collected_at, '^\d{4}-\d\d-\d\d[T ][\d:.]+$') AS TIMESTAMP) AS collected_at,
    data_source,
    regexp_matches(lower(review_text), 'excellent|perfect|amazing|fantastic|wonderful') AS contains_positive_keywords,
    regexp_matches(lower(review_text), 'bad|terrible|awful|disappointing|poor') AS contains_negative_keywords,
    regexp_matches(lower(review_text), 'service') AS mentions_service,
    regexp_matches(lower(review_text), 'food|dish|meal|cuisine|taste') AS mentions_food
FROM raw_reviews
WHERE rating BETWEEN 1 AND 5
