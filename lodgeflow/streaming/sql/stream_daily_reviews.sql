SELECT nullif(market, '') AS market, review_date::DATE AS review_day,
       count(*) FILTER (received_at <= review_date + INTERVAL 168 HOUR) AS on_time_count,
       count(*) FILTER (received_at > review_date + INTERVAL 168 HOUR) AS late_count
FROM feed LEFT JOIN dimensions ON _id = listing_id WHERE review_date IS NOT NULL GROUP BY 1, 2
