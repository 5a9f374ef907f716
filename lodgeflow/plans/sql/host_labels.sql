SELECT _id, coalesce(host_name, 'N/A') AS host_name FROM dimensions
