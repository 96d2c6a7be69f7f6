-- Every response once, with its body as `doc` if that is a JSON object, and the reason why it is unusable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT *,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'unparseable'
        WHEN endpoint IN ('place_search', 'place_details') AND (doc ->> 'status') IS DISTINCT FROM 'OK'
            THEN 'api_status'
    END AS reason
FROM parsed
