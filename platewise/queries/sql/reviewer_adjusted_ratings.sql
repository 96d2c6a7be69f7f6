-- Twenty steps that set the effects of the places and of the authors in turn, each carried on every pair.
WITH RECURSIVE pairs AS (
    SELECT place_id, author_url, avg(rating) AS stars, avg(avg(rating)) OVER () AS mean
    FROM raw_reviews
    WHERE rating BETWEEN 1 AND 5 AND place_id IS NOT NULL AND author_url IS NOT NULL
    GROUP BY place_id, author_url
), steps AS (
    SELECT *, 0 AS step, 0::DOUBLE AS place_effect, 0::DOUBLE AS author_effect FROM pairs
    UNION ALL
    SELECT place_id, author_url, stars, mean, step + 1,
        if(step % 2 = 0, sum(stars - mean - author_effect) OVER place / (count(*) OVER place + 5), place_effect),
        if(step % 2 = 1, sum(stars - mean - place_effect) OVER author / (count(*) OVER author + 5), author_effect)
    FROM steps
    WHERE step < 20
    WINDOW place AS (PARTITION BY place_id), author AS (PARTITION BY author_url)
)
SELECT place_id, count(*) AS reviewers, avg(stars) AS mean_rating, max(mean + place_effect) AS adjusted_rating
FROM steps
WHERE step = 20
GROUP BY place_id
