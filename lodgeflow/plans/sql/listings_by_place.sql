SELECT country, market, count(*) AS listing_count FROM dimensions GROUP BY ALL
