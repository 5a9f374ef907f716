SELECT (row_number() OVER (ORDER BY avg_availability DESC, market))::INT AS row_no, *
FROM (
    SELECT market, count(availability_365) AS listing_count,
           round(avg(availability_365)::DECIMAL(30, 8), 2)::DOUBLE AS avg_availability
    FROM facts JOIN dimensions USING (_id) WHERE market <> '' GROUP BY ALL
)
WHERE listing_count >= 5
