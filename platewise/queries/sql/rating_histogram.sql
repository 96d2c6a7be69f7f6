SELECT bin::INT AS bin, (bin - 1) / 4 AS bin_low, bin / 4 AS bin_high, count(rating) AS restaurants
FROM generate_series(1, 20) AS bins (bin)
LEFT JOIN {{mart_top_restaurants}} AS mart
    ON rating >= (bin - 1) / 4 AND (rating < bin / 4 OR (bin = 20 AND rating = 5))
GROUP BY bins.bin
