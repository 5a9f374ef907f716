SELECT room_type, count(*) AS listing_count,
       round(avg(review_scores_rating)::DECIMAL(30, 8), 2)::DOUBLE AS avg_rating
FROM listing_elemental JOIN facts USING (_id) WHERE review_scores_rating IS NOT NULL GROUP BY ALL
