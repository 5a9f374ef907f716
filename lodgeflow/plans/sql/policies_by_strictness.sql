SELECT (CASE kind WHEN 'flexible' THEN 1 WHEN 'moderate' THEN 2 WHEN 'strict' THEN 3 ELSE 4 END)
           ::BIGINT AS strictness,
       kind, count(*) AS listing_count
FROM policies GROUP BY ALL
