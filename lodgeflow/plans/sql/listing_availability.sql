SELECT _id, market, availability_365 FROM dimensions JOIN facts USING (_id)
