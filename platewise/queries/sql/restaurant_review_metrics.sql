WITH listings AS {{stg_restaurants}}, reviews AS {{stg_reviews}}
SELECT * FROM {{_metrics_of_staged}}
