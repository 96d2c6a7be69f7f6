SELECT city, rating, count(*) AS restaurants
FROM raw_restaurants
WHERE data_source = 'places_diverse' AND NOT isnan(rating)
GROUP BY ALL
