SELECT row_number() OVER (ORDER BY listing_count DESC, market) AS row_no, *
FROM (SELECT market, count(*) AS listing_count FROM dimensions WHERE market <> '' GROUP BY ALL)
WHERE listing_count >= 5
