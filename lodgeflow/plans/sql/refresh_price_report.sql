WITH current_prices AS (
    FROM (
        SELECT _id, last_scraped, NULL AS scrape_id, price FROM facts
        UNION ALL
        SELECT listing_id, last_scraped, scrape_id, if(delisted, NULL, price)
        FROM scrapes WHERE last_scraped IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY _id ORDER BY last_scraped DESC NULLS LAST, scrape_id DESC NULLS FIRST) = 1
)
SELECT property_type, country, count(price) AS listing_count,
       round(avg(price)::DECIMAL(30, 8), 2)::DOUBLE AS avg_price
FROM current_prices JOIN listing_elemental USING (_id) JOIN dimensions USING (_id)
WHERE property_type <> '' AND country <> ''
GROUP BY ALL HAVING listing_count >= 3
