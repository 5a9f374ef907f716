SELECT (3 - grouping(country) - grouping(market) - grouping(property_type))::INT AS level_no,
       country, market, property_type, count(*) AS listing_count, min(price) AS min_price,
       max(price) AS max_price, round(avg(price)::DECIMAL(30, 8), 2)::DOUBLE AS avg_price
FROM listings
WHERE price IS NOT NULL AND country <> '' AND market <> '' AND property_type <> ''
GROUP BY ROLLUP (country, market, property_type) HAVING listing_count > 0
