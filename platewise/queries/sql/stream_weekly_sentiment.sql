SELECT city, (reviewed_at::DATE - days_back)::TIMESTAMP AS window_start,
    count(*) AS reviews,
    count(*) FILTER (rating >= 4) AS positive_reviews,
    count(*) FILTER (rating <= 2) AS negative_reviews,
    avg(rating) AS avg_rating
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM {{_dated_reviews}})
GROUP BY ALL
