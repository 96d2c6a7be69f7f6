WITH files AS (
    SELECT * FROM {{_chosen_files}} QUALIFY count(*) OVER (PARTITION BY city) = 2 AND entity = 'restaurants'
)
SELECT cell['place_id'] AS place_id, city,
    cell['name'] AS name,
    try_cast(cell['rating'] AS DOUBLE) AS rating,
    try_cast(regexp_extract(cell['user_ratings_total'], '^(-?\d+)(\.0*)?$', 1) AS INT) AS user_ratings_total,
    try_cast(regexp_extract(cell['price_level'], '^(-?\d+)(\.0*)?$', 1) AS INT) AS price_level,
    cell['formatted_address'] AS formatted_address,
    cell['formatted_phone_number'] AS formatted_phone_number,
    cell['website'] AS website,
    cell['types'] AS types,
    cell['primary_type'] AS primary_type,
    try_cast(cell['latitude'] AS DOUBLE) AS latitude,
    try_cast(cell['longitude'] AS DOUBLE) AS longitude,
    cell['opening_hours'] AS opening_hours,
    cell['search_strategy'] AS search_strategy,
    cell['expected_rating_range'] AS expected_rating_range,
    cell['collected_at'] AS collected_at,
    cell['data_source'] AS data_source
FROM {{_csv_records}}
