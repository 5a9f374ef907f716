SELECT _id, len(amenities)::INT AS amenity_count FROM dimensions
