SELECT (row_number() OVER (ORDER BY declared_listings DESC, host_name))::INT AS row_no, *
FROM (
    SELECT host_name, host_listings_count AS declared_listings,
           count(DISTINCT market) AS market_count,
           coalesce(string_agg(DISTINCT market, '|' ORDER BY market), '') AS markets,
           true AS is_superhost
    FROM dimensions WHERE host_is_superhost GROUP BY 1, 2
)
WHERE declared_listings >= 4 AND host_name <> ''
QUALIFY row_no <= 20
