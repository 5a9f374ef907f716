SELECT (row_number() OVER (ORDER BY number_of_reviews DESC, _id))::INT AS row_no, name, market,
       number_of_reviews AS review_count, review_scores_rating AS rating, price::DOUBLE AS price
FROM listings
WHERE rating > 80 AND review_count IS NOT NULL
QUALIFY row_no <= 10
