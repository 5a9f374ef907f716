SELECT _id, _id IN (SELECT _id FROM listing_elemental) AS in_elemental,
       _id IN (SELECT _id FROM listing_dimensions) AS in_dimensions,
       _id IN (SELECT _id FROM listing_facts) AS in_facts
FROM (
    SELECT _id FROM listing_elemental UNION SELECT _id FROM listing_dimensions
    UNION SELECT _id FROM listing_facts EXCEPT SELECT _id FROM listings
)
