SELECT * REPLACE (
    if(amenities IS NULL, NULL, coalesce(array_to_string(amenities, '|'), '')) AS amenities)
FROM dimensions
