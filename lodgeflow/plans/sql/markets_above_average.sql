SELECT market, count(*) AS listing_count, avg(availability_365) AS market_mean, overall_mean
FROM (
    SELECT market, availability_365, avg(availability_365) OVER () AS overall_mean
    FROM listings WHERE market <> '' AND availability_365 IS NOT NULL
)
GROUP BY ALL HAVING market_mean > overall_mean
