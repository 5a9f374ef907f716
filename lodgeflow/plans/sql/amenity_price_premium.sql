SELECT amenity, count(*) AS listing_count, avg(ratio) AS avg_price_ratio
FROM offers JOIN (
    SELECT _id, price / avg(price) OVER (PARTITION BY market, room_type) AS ratio
    FROM listings WHERE price > 0 AND market <> '' AND room_type <> ''
) USING (_id)
GROUP BY ALL HAVING listing_count >= 3
