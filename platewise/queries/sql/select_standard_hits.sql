SELECT city, snapshot_ts, seq, query_idx, page, pos, place_id,
    hit ->> 'name' AS name, (hit ->> 'rating')::DOUBLE AS rating
FROM {{_standard_hits}}
