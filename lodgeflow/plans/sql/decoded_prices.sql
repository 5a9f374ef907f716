SELECT _id, stored.price['$numberDecimal'] AS price_text, facts.price::DOUBLE AS price
FROM listing_facts stored JOIN facts USING (_id)
