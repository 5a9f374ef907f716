SELECT (row_number() OVER (ORDER BY price DESC, _id))::INT AS row_no, _id, price
FROM facts WHERE price IS NOT NULL QUALIFY row_no <= 15
