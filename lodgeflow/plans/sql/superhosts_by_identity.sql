SELECT host_id, host_name, host_listings_count AS declared_listings, count(*) AS listing_count,
       count(DISTINCT market) AS market_count,
       coalesce(string_agg(DISTINCT market, '|' ORDER BY market), '') AS markets,
       count(*) OVER (PARTITION BY host_name, host_listings_count) - 1 AS namesake_count
FROM dimensions
WHERE host_is_superhost AND declared_listings >= 4 AND host_id <> '' AND host_name <> ''
GROUP BY 1, 2, 3
