WITH keywords AS (
    SELECT unnest(string_split(words, ' ')) AS keyword, keyword_group
    FROM (VALUES
        ('positive', 'excellent perfect amazing fantastic wonderful'),
        ('negative', 'bad terrible awful disappointing poor'),
        ('service', 'service'),
        ('food', 'food dish meal cuisine taste')
    ) AS lists (keyword_group, words)
)
SELECT keyword, keyword_group,
    count(rating) AS reviews,
    count(*) FILTER (rating >= 4) AS positive_reviews,
    count(*) FILTER (rating <= 2) AS negative_reviews,
    avg(rating) AS avg_rating
FROM keywords
LEFT JOIN raw_reviews ON rating BETWEEN 1 AND 5 AND contains(lower(text), keyword)
GROUP BY ALL
