WITH raw_restaurants AS {{load_latest_restaurants}}, raw_reviews AS {{load_latest_reviews}}
SELECT * FROM {{mart_top_restaurants}}
