SELECT (row_number() OVER (ORDER BY count(*) DESC, host_id))::INT AS row_no, host_id,
       count(*) AS listing_count
FROM dimensions WHERE host_id <> '' GROUP BY host_id QUALIFY row_no <= 20
