-- Only the keys: the other columns may come from any copy.
SELECT DISTINCT place_id, author_name, review_text, review_timestamp FROM {{stg_reviews}}
