SELECT _id, host_id, host_name, host_is_superhost, host_listings_count, country, market
FROM dimensions
