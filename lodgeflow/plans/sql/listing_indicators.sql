SELECT _id, (kind = 'flexible')::INT AS is_flexible,
       coalesce(host_is_superhost::INT, 0) AS is_superhost
FROM dimensions JOIN policies USING (_id)
