SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lng,
    count(*) AS restaurants,
    avg(rating) FILTER (rating > 0 AND rating <= 5) AS avg_rating,
    avg(quality_score) AS avg_quality_score,
    first(restaurant_name ORDER BY quality_score DESC, restaurant_name) AS best_restaurant
FROM {{mart_top_restaurants}}
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
