SELECT 1 AS row_no, 'stored' AS category, count(*) AS listing_count FROM dimensions
UNION ALL SELECT 2, 'with_market', count(*) FROM dimensions WHERE market <> ''
UNION ALL SELECT 3, 'flexible', count(*) FROM policies WHERE kind = 'flexible'
UNION ALL SELECT 4, 'large_superhost', count(*)
FROM dimensions WHERE host_is_superhost AND host_listings_count >= 4 AND host_name <> ''
