SELECT _id, name, property_type, price, number_of_reviews, availability_365,
       review_scores_rating AS rating, cancellation_policy, len(amenities)::INT AS amenity_count,
       country, market, host_name, host_is_superhost, host_listings_count
FROM listings
