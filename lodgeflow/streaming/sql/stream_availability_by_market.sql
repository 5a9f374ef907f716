SELECT market, count(availability_365) AS listing_count,
       round(avg(availability_365)::DECIMAL(30, 8), 2)::DOUBLE AS avg_availability
FROM newest_scrapes JOIN dimensions ON _id = listing_id
WHERE NOT delisted AND market <> '' GROUP BY ALL HAVING listing_count >= 5
