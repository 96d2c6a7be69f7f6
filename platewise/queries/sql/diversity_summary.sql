SELECT city,
    count(*) AS total_restaurants,
    avg(stars) AS avg_rating,
    min(stars) AS min_rating,
    max(stars) AS max_rating,
    max(stars) - min(stars) AS rating_range,
    count(DISTINCT [search_strategy]) AS strategies
FROM (SELECT *, if(isnan(rating), NULL, rating) AS stars FROM raw_restaurants)
WHERE data_source = 'places_diverse'
GROUP BY city
