-- The mean is rounded half to even in whole-number arithmetic on millionths.
WITH sums AS (
    SELECT city, search_strategy,
        count(*) FILTER (NOT isnan(rating)) AS rated_restaurants,
        sum(round(if(isnan(rating), NULL, rating) * 1e6)::HUGEINT) * 100 AS total
    FROM raw_restaurants
    WHERE data_source = 'places_diverse' AND search_strategy IS NOT NULL
    GROUP BY ALL
), parts AS (
    SELECT *, rated_restaurants * 1000000 AS unit, abs(total) // unit AS whole, 2 * (abs(total) % unit) AS twice_rest
    FROM sums
)
SELECT city, search_strategy, rated_restaurants,
    sign(total) * (whole + (twice_rest > unit OR (twice_rest = unit AND whole % 2 = 1))::INT) / 100 AS avg_rating
FROM parts
