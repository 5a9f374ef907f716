SELECT market, has_wifi, has_breakfast, has_cable_tv, count(*) AS listing_count
FROM families WHERE len(amenities) > 0 GROUP BY ALL
