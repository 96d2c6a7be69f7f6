WITH listing_rows AS (
    SELECT * REPLACE (
        NULL::VARCHAR AS formatted_phone_number, NULL::VARCHAR AS website,
        types AS primary_type, NULL::VARCHAR AS opening_hours
    )
    FROM raw_restaurants
)
SELECT * FROM {{_staged_restaurants}}
