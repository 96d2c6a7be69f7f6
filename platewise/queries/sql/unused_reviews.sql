WITH judged AS (
    SELECT city, place_id, restaurant_name,
        CASE
            WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'invalid_rating'
            WHEN place_id IN (SELECT place_id FROM raw_restaurants WHERE name IS NOT NULL) THEN NULL
            WHEN place_id IS NULL AND EXISTS (
                SELECT 1 FROM raw_restaurants AS listing
                WHERE listing.place_id IS NULL
                    AND listing.city = raw_reviews.city AND listing.name = restaurant_name
            ) THEN NULL
            WHEN place_id IS NULL THEN 'no_name_match'
            WHEN place_id IN (SELECT place_id FROM raw_restaurants) THEN 'nameless_listing'
            ELSE 'unknown_id'
        END AS reason
    FROM raw_reviews
)
SELECT *, count(*) AS reviews FROM judged WHERE reason IS NOT NULL GROUP BY ALL
