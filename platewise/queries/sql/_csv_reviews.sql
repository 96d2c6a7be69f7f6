-- The records of the review snapshots in `files`, typed.
SELECT path, file_name, cell['place_id'] AS place_id, city,
    cell['restaurant_name'] AS restaurant_name,
    cell['author_name'] AS author_name,
    cell['author_url'] AS author_url,
    cell['language'] AS language,
    cell['profile_photo_url'] AS profile_photo_url,
    try_cast(regexp_extract(cell['rating'], '^(-?\d+)(\.0*)?$', 1) AS INT) AS rating,
    cell['relative_time_description'] AS relative_time_description,
    cell['text'] AS text,
    try_cast(regexp_extract(cell['time'], '^(-?\d+)(\.0*)?$', 1) AS BIGINT) AS time,
    cell['collected_at'] AS collected_at,
    cell['data_source'] AS data_source
FROM {{_csv_records}}
