SELECT market, string_agg(DISTINCT kind, '|' ORDER BY kind) AS kinds FROM policies GROUP BY ALL
