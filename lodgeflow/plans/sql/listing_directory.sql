SELECT 'listing' AS kind, _id AS listing_id, name AS title, listing_url AS url
FROM listing_elemental
