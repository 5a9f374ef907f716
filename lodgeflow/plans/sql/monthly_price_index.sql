WITH closing AS (
    SELECT *, date_trunc('month', last_scraped)::DATE AS month_start
    FROM scrapes WHERE last_scraped IS NOT NULL
    QUALIFY NOT delisted AND price > 0 AND row_number() OVER (
        PARTITION BY listing_id, month_start ORDER BY last_scraped DESC, scrape_id DESC) = 1
)
SELECT market, c.month_start, count(*) AS listing_count, avg(c.price) AS avg_price,
       count(p.price) AS matched_count,
       sum(c.price) FILTER (p.price IS NOT NULL)::DOUBLE / sum(p.price)::DOUBLE AS price_ratio
FROM closing c JOIN dimensions ON _id = c.listing_id
LEFT JOIN closing p
       ON p.listing_id = c.listing_id AND p.month_start = c.month_start - INTERVAL 1 MONTH
WHERE market <> '' GROUP BY ALL
