SELECT _id, coalesce(host_name, 'N/A') AS host_name, len(amenities)::INT AS amenity_count,
       count(*) OVER () AS stored_count
FROM dimensions ORDER BY _id LIMIT 1
