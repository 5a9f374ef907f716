SELECT _id, market, cancellation_policy
FROM dimensions WHERE _id IN (SELECT _id FROM policies WHERE kind = 'flexible')
