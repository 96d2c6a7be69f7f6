WITH good AS (
    SELECT *, doc -> '$.results[*]' AS results FROM {{_judged_responses}} WHERE reason IS NULL
), hits AS (
    SELECT collector, city, snapshot_ts, response_id, received_at,
        generate_subscripts(results, 1)::INT AS pos, unnest(results) AS hit
    FROM good WHERE endpoint = 'place_search'
)
SELECT hits.response_id AS search_response_id, pos, good.response_id AS details_response_id, city,
    request_id AS place_id,
    (hit ->> 'rating')::DOUBLE AS search_rating,
    (doc ->> '$.result.rating')::DOUBLE AS details_rating,
    coalesce(json_array_length(doc, '$.result.reviews'), 0)::INT AS review_count
FROM hits JOIN good USING (collector, city, snapshot_ts)
WHERE endpoint = 'place_details' AND request_id = (hit ->> 'place_id')
    AND good.received_at BETWEEN hits.received_at AND hits.received_at + INTERVAL 900 SECOND
