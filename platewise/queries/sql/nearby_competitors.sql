WITH origins AS {{_located_places}}, targets AS (SELECT * FROM origins), rivals AS (
    SELECT * FROM {{_distances}} WHERE distance_m <= 300 AND a.place_id <> b.place_id
)
SELECT place_id, rating,
    count(b) AS competitors,
    count(*) FILTER (b.rating > rating) AS better_rated,
    avg(b.rating) AS competitor_avg_rating,
    first(b.place_id ORDER BY distance_m, b.place_id) AS nearest_place_id
FROM origins LEFT JOIN rivals ON a.place_id = place_id
GROUP BY place_id, rating
