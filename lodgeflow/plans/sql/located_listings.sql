SELECT _id, country, market FROM dimensions WHERE country <> '' AND market <> ''
