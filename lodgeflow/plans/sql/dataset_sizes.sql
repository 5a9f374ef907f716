SELECT 'elemental' AS dataset, count(*) AS row_count FROM listing_elemental
UNION ALL SELECT 'dimensions', count(*) FROM listing_dimensions
UNION ALL SELECT 'facts', count(*) FROM listing_facts
