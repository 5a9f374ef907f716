SELECT market,
       (row_number() OVER (PARTITION BY market ORDER BY number_of_reviews DESC, _id))::INT AS row_no,
       _id, name, number_of_reviews AS review_count, review_scores_rating AS rating
FROM listings WHERE rating > 80 AND review_count IS NOT NULL AND market <> ''
QUALIFY row_no <= 10
