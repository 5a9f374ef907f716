SELECT _id, name FROM listing_elemental WHERE regexp_matches(lower(name), 'beach|harbour|pier')
