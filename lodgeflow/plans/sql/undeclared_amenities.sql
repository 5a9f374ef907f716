WITH prose AS (
    SELECT _id, unnest(range(9)) AS place,
           unnest(['summary', 'space', 'description', 'neighborhood_overview', 'notes', 'transit',
                   'access', 'interaction', 'house_rules']) AS field,
           unnest([summary, space, description, neighborhood_overview, notes, transit,
                   access, interaction, house_rules]) AS text
    FROM dimensions
), lacking AS (
    SELECT _id, 'wifi' AS family, 'wifi|internet' AS terms FROM families WHERE NOT has_wifi
    UNION ALL SELECT _id, 'breakfast', 'breakfast' FROM families WHERE NOT has_breakfast
    UNION ALL SELECT _id, 'cable_tv', 'tv|television|cable' FROM families WHERE NOT has_cable_tv
)
SELECT _id, family, string_agg(field, ',' ORDER BY place) AS found_in
FROM lacking JOIN prose USING (_id) WHERE regexp_matches(lower(text), terms) GROUP BY ALL
