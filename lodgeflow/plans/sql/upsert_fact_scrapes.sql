WITH applied AS (
    SELECT s.*, f._id IS NULL AS is_new
    FROM newest_scrapes s LEFT JOIN facts f ON _id = listing_id
    WHERE f.last_scraped IS NULL OR f.last_scraped < s.last_scraped
)
SELECT _id, 'kept' AS outcome, last_scraped, price, number_of_reviews, availability_365,
       review_scores_rating AS rating
FROM facts WHERE _id NOT IN (SELECT listing_id FROM applied)
UNION ALL
SELECT listing_id, if(is_new, 'inserted', 'updated'), last_scraped, price, number_of_reviews,
       availability_365, review_scores_rating
FROM applied WHERE NOT delisted
