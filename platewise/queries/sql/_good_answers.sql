-- The last attempt at each request for details or reviews, if it is usable.
SELECT *
FROM {{_judged_responses}}
WHERE endpoint IN ('place_details', 'business_reviews') AND request_id IS NOT NULL
QUALIFY reason IS NULL
    AND response_id = max(response_id) OVER (PARTITION BY collector, city, snapshot_ts, endpoint, request_id)
