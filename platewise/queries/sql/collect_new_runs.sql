WITH counted (collector, city, snapshot_ts, what) AS (
    SELECT collector, city, snapshot_ts, 'rejected' FROM {{rejected_responses}}
    UNION ALL SELECT 'standard', city, snapshot_ts, 'restaurant' FROM {{collect_standard_restaurants}}
    UNION ALL SELECT 'standard', city, snapshot_ts, 'review' FROM {{collect_standard_reviews}}
    UNION ALL SELECT 'diverse', city, snapshot_ts, 'restaurant' FROM {{collect_diverse_restaurants}}
    UNION ALL SELECT 'diverse', city, snapshot_ts, 'review' FROM {{collect_diverse_reviews}}
    UNION ALL SELECT 'business', run_city, snapshot_ts, 'restaurant' FROM {{collect_businesses}}
    UNION ALL SELECT 'business', run_city, snapshot_ts, 'review' FROM {{collect_business_reviews}}
), runs AS (
    SELECT collector, city, snapshot_ts, count(DISTINCT response_id) AS responses, max(response_id) AS last_response_id
    FROM api_responses WHERE collector IN ('standard', 'diverse', 'business') GROUP BY ALL
)
SELECT collector, city, snapshot_ts, responses, last_response_id,
    count(*) FILTER (what = 'rejected') AS rejected,
    count(*) FILTER (what = 'restaurant') AS restaurants,
    count(*) FILTER (what = 'review') AS reviews,
    if(restaurants > 0, 'collected', 'empty') AS status
FROM runs LEFT JOIN counted USING (collector, city, snapshot_ts)
GROUP BY collector, city, snapshot_ts, responses, last_response_id
