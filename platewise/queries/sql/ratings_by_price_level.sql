SELECT city, price_category,
    count(*) AS restaurants,
    count(stars) AS rated,
    avg(stars) AS avg_rating,
    median(stars) AS median_rating,
    sum(stars * total_reviews_count) / nullif(sum(total_reviews_count) FILTER (stars > 0), 0) AS weighted_rating,
    count(*) FILTER (is_highly_rated) AS highly_rated
FROM (SELECT *, if(rating > 0 AND rating <= 5, rating, NULL) AS stars FROM {{stg_restaurants}})
GROUP BY ALL
