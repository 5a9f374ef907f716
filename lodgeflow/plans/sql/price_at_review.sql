SELECT review_id, feed.listing_id, scrape_id, if(delisted, NULL, price) AS price
FROM feed ASOF LEFT JOIN (
    FROM scrapes WHERE last_scraped IS NOT NULL
    QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY listing_id, last_scraped)
) s ON feed.listing_id = s.listing_id AND review_date >= last_scraped
