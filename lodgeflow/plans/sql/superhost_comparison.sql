SELECT country, host_is_superhost AS is_superhost, count(*) AS listing_count,
       count(DISTINCT host_id) FILTER (host_id <> '') AS host_count,
       round(avg(price)::DECIMAL(30, 8), 2)::DOUBLE AS avg_price,
       round(avg(review_scores_rating)::DECIMAL(30, 8), 2)::DOUBLE AS avg_rating,
       round(avg(number_of_reviews)::DECIMAL(30, 8), 2)::DOUBLE AS avg_reviews
FROM facts JOIN dimensions USING (_id)
WHERE country <> '' AND host_is_superhost IS NOT NULL
GROUP BY ALL HAVING listing_count >= 3
