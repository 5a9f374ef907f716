SELECT listing_id, count(*) AS review_count, min(d) AS first_day, max(d) AS last_day,
       nullif(max(gap), 0)::INT AS longest_gap_days, max(coming) AS peak_30_days
FROM (
    SELECT listing_id, review_date::DATE AS d, d - lag(d) OVER days AS gap,
           count(*) OVER (days RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAY FOLLOWING) AS coming
    FROM feed WHERE review_date IS NOT NULL
    WINDOW days AS (PARTITION BY listing_id ORDER BY review_date::DATE)
)
GROUP BY ALL
