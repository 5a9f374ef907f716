SELECT market, n::BIGINT AS listing_count, count(*) AS host_count,
       first(host_id ORDER BY held DESC, host_id) AS top_host_id, max(held) AS top_host_listings,
       coalesce(sum(held) FILTER (held >= 4), 0)::BIGINT AS multi_host_listings,
       sum((held / n) ** 2) AS concentration
FROM (
    SELECT market, host_id, count(*) AS held, sum(count(*)) OVER (PARTITION BY market) AS n
    FROM dimensions WHERE market <> '' AND host_id <> '' GROUP BY market, host_id
)
WHERE n >= 5 GROUP BY market, n
