SELECT market, count(*) AS listing_count,
       count(*) FILTER (kind = 'flexible') AS flexible_count,
       count(*) FILTER (kind = 'moderate') AS moderate_count,
       count(*) FILTER (kind = 'strict') AS strict_count,
       count(*) FILTER (kind = 'other') AS other_count,
       round((100 * flexible_count / listing_count)::DECIMAL(30, 8), 2)::DOUBLE AS flexible_pct
FROM policies WHERE market <> '' GROUP BY market HAVING listing_count >= 3
