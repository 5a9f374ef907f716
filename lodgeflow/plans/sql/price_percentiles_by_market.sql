SELECT market, n AS listing_count,
       prices[(25 * n + 99) // 100] AS p25, prices[(50 * n + 99) // 100] AS p50,
       prices[(75 * n + 99) // 100] AS p75, prices[(90 * n + 99) // 100] AS p90
FROM (
    SELECT market, count(*) AS n, list(price ORDER BY price) AS prices
    FROM facts JOIN dimensions USING (_id) WHERE price IS NOT NULL AND market <> '' GROUP BY ALL
)
WHERE n >= 5
