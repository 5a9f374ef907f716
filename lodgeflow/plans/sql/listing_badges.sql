SELECT _id, 'well_rated' AS badge
FROM facts WHERE review_scores_rating > 80 AND number_of_reviews IS NOT NULL
UNION ALL SELECT _id, 'flexible' FROM policies WHERE kind = 'flexible'
UNION ALL SELECT _id, 'large_superhost'
FROM dimensions WHERE host_is_superhost AND host_listings_count >= 4 AND host_name <> ''
