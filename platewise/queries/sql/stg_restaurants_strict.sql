WITH listing_rows AS (SELECT * FROM raw_restaurants WHERE place_id IS NOT NULL)
SELECT * FROM {{_staged_restaurants}}
