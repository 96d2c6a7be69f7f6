WITH judged AS {{_judged_responses}}, runs AS (
    SELECT DISTINCT collector, city, snapshot_ts FROM api_responses
), searches AS (
    SELECT *, if(collector = 'business', 'business_search', 'place_search') AS endpoint, 1 AS page,
        unnest(CASE collector
            WHEN 'standard' THEN range(6)
            WHEN 'diverse' THEN (SELECT list(query_idx) FROM search_strategies)
            WHEN 'business' THEN [0]
        END) AS query_idx
    FROM runs
    UNION ALL BY NAME
    SELECT collector, city, snapshot_ts, endpoint, query_idx, page + 1 AS page, doc ->> 'next_page_token' AS page_token
    FROM judged
    WHERE page < 6 AND response_id IN (SELECT response_id FROM {{followed_search_pages}} WHERE has_next)
), items (collector, city, snapshot_ts, endpoint, request_id) AS (
    SELECT 'standard', city, snapshot_ts, 'place_details', place_id FROM {{select_standard_hits}}
    UNION SELECT 'diverse', city, snapshot_ts, 'place_details', place_id FROM {{quota_sample}}
    UNION SELECT 'business', run_city, snapshot_ts, 'business_reviews', id FROM {{collect_businesses}}
), last_hits AS (
    SELECT * FROM {{_numbered_hits}} WHERE seq = 60
), needed AS (
    SELECT searches.*
    FROM searches LEFT JOIN last_hits USING (collector, city, snapshot_ts)
    WHERE seq IS NULL OR (searches.query_idx, searches.page) <= (last_hits.query_idx, last_hits.page)
    UNION BY NAME
    SELECT * FROM items WHERE request_id <> ''
), tried AS (
    SELECT needed.*, count(response_id) AS attempts,
        arg_max({reason: reason, status: doc ->> 'status'}, response_id) AS last
    FROM needed LEFT JOIN judged
        ON needed.collector = judged.collector AND needed.city = judged.city
        AND needed.snapshot_ts = judged.snapshot_ts AND needed.endpoint = judged.endpoint
        AND coalesce(needed.request_id, needed.query_idx || '/' || needed.page)
            = if(judged.endpoint LIKE '%search', judged.query_idx || '/' || judged.page, judged.request_id)
    GROUP BY ALL
)
SELECT collector, city, snapshot_ts, endpoint, query_idx, page, request_id, page_token,
    if(attempts = 0, 'missing', last.reason) AS reason,
    if(last.reason = 'api_status', last.status, NULL) AS api_status,
    attempts, attempts >= 3 AS exhausted
FROM tried
WHERE attempts = 0 OR last.reason IS NOT NULL
