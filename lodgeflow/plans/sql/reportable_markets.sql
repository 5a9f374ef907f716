SELECT market, count(*) AS listing_count FROM dimensions WHERE market <> '' GROUP BY ALL
HAVING listing_count >= 5
