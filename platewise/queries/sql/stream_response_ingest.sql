SELECT endpoint, received_at::DATE AS received_date, coalesce(reason, 'accepted') AS outcome,
    count(*) AS responses,
    coalesce(sum(
        CASE endpoint
            WHEN 'place_search' THEN json_array_length(doc, 'results')
            WHEN 'place_details' THEN (json_type(doc, 'result') = 'OBJECT')::INT
            WHEN 'business_search' THEN json_array_length(doc, 'businesses')
            WHEN 'business_reviews' THEN json_array_length(doc, 'reviews')
        END
    ) FILTER (reason IS NULL), 0)::BIGINT AS records
FROM {{_judged_responses}}
GROUP BY ALL
