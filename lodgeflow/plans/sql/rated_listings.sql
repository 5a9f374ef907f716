SELECT _id, review_scores_rating FROM facts WHERE review_scores_rating IS NOT NULL
