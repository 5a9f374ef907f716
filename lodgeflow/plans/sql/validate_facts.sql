SELECT _id, 'price_unreadable' AS rule_name
FROM listing_facts stored JOIN facts USING (_id)
WHERE stored.price['$numberDecimal'] IS NOT NULL AND facts.price IS NULL
UNION ALL SELECT _id, 'price_not_positive' FROM facts WHERE price <= 0
UNION ALL SELECT _id, 'availability_range' FROM facts
          WHERE availability_365 < 0 OR availability_365 > 365
UNION ALL SELECT _id, 'rating_range' FROM facts
          WHERE review_scores_rating < 0 OR review_scores_rating > 100
UNION ALL SELECT _id, 'review_dates_reversed' FROM facts WHERE first_review > last_review
UNION ALL SELECT _id, 'review_count_mismatch' FROM facts WHERE number_of_reviews <> len(reviews)
