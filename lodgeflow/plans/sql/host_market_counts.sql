SELECT host_name, host_listings_count, host_is_superhost, count(DISTINCT market) AS market_count
FROM dimensions GROUP BY ALL
