WITH accepted AS (
    FROM scrapes WHERE NOT delisted AND price > 0 AND last_scraped IS NOT NULL
    QUALIFY coalesce(last_scraped > max(last_scraped) OVER (
        PARTITION BY listing_id ORDER BY scrape_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT scrape_id, listing_id, last_scraped,
       lag(price) OVER (PARTITION BY listing_id ORDER BY scrape_id) AS old_price, price AS new_price
FROM accepted QUALIFY 5 * abs(new_price - old_price)::DECIMAL(30, 2) >= old_price
