-- Each identified place's smallest position and highest usable rating.
SELECT place_id,
    min([latitude, longitude])[1] AS latitude,
    min([latitude, longitude])[2] AS longitude,
    max(rating) FILTER (rating > 0 AND rating <= 5) AS rating
FROM raw_restaurants
WHERE place_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY place_id
