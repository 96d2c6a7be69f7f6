SELECT * REPLACE (
    coalesce([
        age[2] FOR age IN [
            ['jour|day', 'Recent'], ['semaine|week', 'This Week'],
            ['mois|month', 'This Month'], ['an|year', 'This Year']
        ]
        IF regexp_matches(relative_time_description, age[1])
    ][1], 'Old') AS review_age_category
)
FROM {{stg_reviews}}
WHERE place_id IS NOT NULL
