SELECT room_type, lower(cancellation_policy) AS policy, count(*) AS listing_count,
       coalesce(sum(number_of_reviews), 0)::BIGINT AS review_total,
       round(avg(review_scores_rating)::DECIMAL(30, 8), 2)::DOUBLE AS avg_rating
FROM listings GROUP BY ALL
