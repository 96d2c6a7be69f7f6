WITH uses AS (
    SELECT place_id, unnest(list_distinct(regexp_extract_all(lower(text), '\pL{4,}'))) AS word
    FROM raw_reviews
    WHERE rating BETWEEN 1 AND 5 AND place_id IS NOT NULL
), counted AS (
    SELECT place_id, word, count(*) AS place_reviews, sum(count(*)) OVER (PARTITION BY word)::BIGINT AS all_reviews
    FROM uses
    GROUP BY place_id, word
), scored AS (
    SELECT *, place_reviews * place_reviews / all_reviews AS score FROM counted WHERE place_reviews >= 2
)
SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY score DESC, word)::INT AS position,
    word, place_reviews, all_reviews, score
FROM scored
QUALIFY position <= 3
