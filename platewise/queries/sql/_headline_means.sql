-- The headline means of `shown`, rounded half to even in whole-number arithmetic on millionths.
WITH sums AS (
    SELECT name, scale, sum(round(value * 1e6)::HUGEINT) * scale AS total, count(value)::HUGEINT * 1000000 AS unit
    FROM (
        SELECT unnest(['rating', 'positive', 'score']) AS name, unnest([100, 10, 10]) AS scale,
            unnest([rating, positive_sentiment_pct, quality_score]) AS value
        FROM shown
    )
    GROUP BY name, scale
), means AS (
    SELECT name, abs(total) // unit AS whole, 2 * (abs(total) % unit) AS twice_rest,
        sign(total) * (whole + (twice_rest > unit OR (twice_rest = unit AND whole % 2 = 1))::INT) / scale AS mean
    FROM sums
)
SELECT max(mean) FILTER (name = 'rating') AS avg_rating,
    max(mean) FILTER (name = 'positive') AS avg_positive_pct,
    max(mean) FILTER (name = 'score') AS avg_quality_score
FROM means
