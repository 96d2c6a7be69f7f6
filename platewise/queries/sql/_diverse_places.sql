-- Sampled hits that have an id and details.
SELECT hits.city, hits.snapshot_ts, query_idx, pos, place_id, search_strategy, expected_rating_range, details,
    strftime(hits.snapshot_ts, '%Y-%m-%d %H:%M:%S') AS collected_at
FROM {{quota_sample}} AS hits
JOIN {{_details}} AS answers
    ON answers.collector = 'diverse' AND answers.city = hits.city
    AND answers.snapshot_ts = hits.snapshot_ts AND answers.request_id = hits.place_id
WHERE place_id <> ''
