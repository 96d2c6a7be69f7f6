SELECT city, snapshot_ts, query_idx,
    row_number() OVER (PARTITION BY city, snapshot_ts, query_idx ORDER BY pos)::INT AS preview_no,
    search_strategy, coalesce(name, 'Unknown') AS name, rating,
    coalesce(user_ratings_total, 0) AS user_ratings_total,
    count(*) OVER (PARTITION BY city, snapshot_ts, query_idx) AS accepted
FROM {{quota_sample}}
QUALIFY preview_no <= 3
