WITH origins AS {{_located_places}}, targets AS (SELECT * FROM origins), near AS (
    SELECT a.place_id AS one, b.place_id AS other FROM {{_distances}} WHERE distance_m <= 100
), cores AS (
    SELECT one AS place_id FROM near GROUP BY one HAVING count(*) >= 4
), links AS (
    SELECT * FROM near WHERE one IN (SELECT place_id FROM cores) AND other IN (SELECT place_id FROM cores)
), joined AS (
    SELECT one AS place_id, min(component) AS district_id
    FROM near JOIN {{_components}} AS parts ON node = other
    GROUP BY one
)
SELECT place_id,
    CASE
        WHEN place_id IN (SELECT place_id FROM cores) THEN 'core'
        WHEN district_id IS NOT NULL THEN 'border'
        ELSE 'isolated'
    END AS role,
    district_id,
    nullif(count(district_id) OVER (PARTITION BY district_id), 0) AS district_size,
    avg(rating) FILTER (district_id IS NOT NULL) OVER (PARTITION BY district_id) AS district_avg_rating
FROM origins LEFT JOIN joined USING (place_id)
