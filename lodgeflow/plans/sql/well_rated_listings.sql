SELECT _id, review_scores_rating, number_of_reviews
FROM facts WHERE review_scores_rating > 80 AND number_of_reviews IS NOT NULL
