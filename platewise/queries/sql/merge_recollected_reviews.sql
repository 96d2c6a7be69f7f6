SELECT place_id, author_name, review_timestamp, rating, review_text,
    min(collected_at) OVER review AS first_collected_at,
    max(collected_at) OVER review AS last_collected_at
FROM {{stg_reviews}}
WHERE place_id IS NOT NULL AND review_timestamp > 0
WINDOW review AS (PARTITION BY place_id, author_name, review_timestamp)
QUALIFY row_number() OVER (review ORDER BY collected_at DESC NULLS LAST, rating DESC, review_text DESC) = 1
