SELECT *, round((100 * listing_count / sum(listing_count) OVER ())::DECIMAL(30, 8), 2)::DOUBLE
              AS pct_of_total
FROM (SELECT market, count(*) AS listing_count FROM dimensions WHERE market <> '' GROUP BY ALL)
WHERE listing_count >= 5
