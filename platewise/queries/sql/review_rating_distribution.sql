SELECT rating, count(*) AS reviews FROM raw_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY rating
