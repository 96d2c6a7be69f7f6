SELECT * FROM {{mart_top_restaurants}}
