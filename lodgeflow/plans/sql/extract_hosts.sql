SELECT host_id,
       first(host_name ORDER BY uses DESC, host_name) FILTER (host_name <> '') AS host_name,
       coalesce(bool_or(host_is_superhost), false) AS is_superhost,
       max(host_listings_count) AS declared_listings, count(*) AS observed_listings,
       count(DISTINCT market) FILTER (market <> '') AS market_count
FROM (SELECT *, count(*) OVER (PARTITION BY host_id, host_name) AS uses FROM dimensions)
WHERE host_id <> ''
GROUP BY host_id
