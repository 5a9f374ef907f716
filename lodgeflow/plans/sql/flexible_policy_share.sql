SELECT (row_number() OVER (ORDER BY n DESC, market))::INT AS row_no, market, n AS listing_count,
       round((100 * n / sum(n) OVER ())::DECIMAL(30, 8), 2)::DOUBLE AS pct_of_total
FROM (SELECT market, count(*) AS n FROM policies WHERE kind = 'flexible' GROUP BY ALL)
WHERE market <> '' AND n >= 3
QUALIFY row_no <= 15
