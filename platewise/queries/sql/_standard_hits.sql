-- The hits that each standard run keeps, as JSON.
SELECT * FROM {{_numbered_hits}} WHERE seq <= 60 AND place_id <> ''
