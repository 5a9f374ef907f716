SELECT _id, property_type, country, price FROM listings
