WITH readings AS (
    SELECT listing_id, last_scraped, if(delisted, NULL, price) AS price
    FROM scrapes WHERE last_scraped IS NOT NULL
    QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY listing_id, last_scraped)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY last_scraped)
            - row_number() OVER (PARTITION BY listing_id, price ORDER BY last_scraped) AS run
    FROM readings
)
SELECT listing_id, min(last_scraped) AS valid_from,
       lead(min(last_scraped)) OVER (PARTITION BY listing_id ORDER BY min(last_scraped)) AS valid_to,
       price, count(*) AS reading_count
FROM runs GROUP BY listing_id, price, run
