SELECT _id, coalesce(array_to_string(list_sort(amenities), '|'), '') AS amenities
FROM dimensions WHERE len(dimensions.amenities) > 0
