SELECT (row_number() OVER (ORDER BY _id))::INT AS row_no,
       _id, host_id, host_name, host_is_superhost, host_listings_count, country, market
FROM dimensions QUALIFY row_no <= 5
