SELECT market, band, n AS listing_count,
       round((100 * n / sum(n) OVER markets)::DECIMAL(30, 8), 2)::DOUBLE AS pct_of_market
FROM (
    SELECT market, count(*) AS n, CASE
        WHEN availability_365 = 0 THEN 'none'
        WHEN availability_365 BETWEEN 1 AND 90 THEN 'low'
        WHEN availability_365 BETWEEN 91 AND 270 THEN 'medium'
        WHEN availability_365 BETWEEN 271 AND 365 THEN 'high'
        ELSE 'invalid' END AS band
    FROM facts JOIN dimensions USING (_id)
    WHERE market <> '' AND availability_365 IS NOT NULL GROUP BY ALL
)
WINDOW markets AS (PARTITION BY market)
QUALIFY sum(n) OVER markets >= 5
