SELECT (row_number() OVER (ORDER BY avg_price DESC, property_type, country))::INT AS row_no, *
FROM (
    SELECT property_type, country, count(price) AS listing_count,
           round(avg(price)::DECIMAL(30, 8), 2)::DOUBLE AS avg_price
    FROM listings WHERE property_type <> '' AND country <> '' GROUP BY ALL
)
WHERE listing_count >= 3
QUALIFY row_no <= 15
