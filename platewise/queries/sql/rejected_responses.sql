SELECT response_id, collector, city, snapshot_ts, endpoint, http_status, reason,
    CASE WHEN reason = 'api_status' THEN doc ->> 'status' END AS api_status,
    CASE WHEN reason = 'api_status' THEN doc ->> 'error_message' END AS error_message,
    response_id < max(response_id) OVER (
        PARTITION BY collector, city, snapshot_ts, endpoint, query_idx, page, request_id
    ) AS retried
FROM {{_judged_responses}}
QUALIFY reason IS NOT NULL
