WITH marked AS (
    SELECT *, coalesce(review_date > lag(review_date) OVER guest + INTERVAL 168 HOUR, true) AS opens
    FROM feed WHERE reviewer_id <> '' AND received_at <= review_date + INTERVAL 720 HOUR
    WINDOW guest AS (PARTITION BY reviewer_id ORDER BY review_date)
)
SELECT reviewer_id, min(review_date) AS trip_start, max(review_date) AS trip_end,
       count(*) AS review_count, count(DISTINCT listing_id) AS listing_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY reviewer_id ORDER BY review_date) AS trip
      FROM marked)
GROUP BY reviewer_id, trip
