SELECT listing_id, scrape_id, last_scraped, delisted, price, number_of_reviews, availability_365
FROM newest_scrapes
