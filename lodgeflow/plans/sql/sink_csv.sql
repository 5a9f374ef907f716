SELECT * FROM listing_elemental
