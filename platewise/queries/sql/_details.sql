-- The result object of every good details response, as JSON.
SELECT collector, city, snapshot_ts, request_id, response_id, doc -> 'result' AS details
FROM {{_good_answers}}
WHERE endpoint = 'place_details' AND json_type(doc, 'result') = 'OBJECT'
