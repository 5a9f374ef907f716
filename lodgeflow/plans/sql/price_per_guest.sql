SELECT _id, round((price / accommodates)::DECIMAL(30, 8), 2)::DOUBLE AS price_per_guest
FROM facts WHERE accommodates > 0
