WITH months AS (
    SELECT city, date_trunc('month', reviewed_at)::DATE AS review_month,
        count(*) AS reviews, avg(rating) AS avg_rating,
        count(*) FILTER (rating >= 4) AS positive, count(*) FILTER (rating <= 2) AS negative
    FROM {{_dated_reviews}}
    GROUP BY ALL
)
SELECT city, review_month, reviews, avg_rating,
    positive / reviews AS positive_share,
    negative / reviews AS negative_share,
    (
        SELECT positive / reviews FROM months AS other
        WHERE other.city = months.city AND date_diff('month', other.review_month, months.review_month) = 1
    ) AS previous_positive_share,
    (
        SELECT sum(positive) / sum(reviews) FROM months AS other
        WHERE other.city = months.city
            AND date_diff('month', other.review_month, months.review_month) BETWEEN 0 AND 2
    ) AS trailing_positive_share
FROM months
