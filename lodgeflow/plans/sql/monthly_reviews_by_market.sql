WITH months AS (
    SELECT market, date_trunc('month', review_date)::DATE AS month_start,
           count(*) AS review_count, count(DISTINCT reviewer_id) AS reviewer_count
    FROM feed JOIN dimensions ON _id = listing_id
    WHERE market <> '' AND review_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(p.review_count, 0) AS previous_count,
       (sum(m.review_count) OVER (PARTITION BY m.market ORDER BY m.month_start))::BIGINT
           AS running_count
FROM months m
LEFT JOIN months p ON p.market = m.market AND p.month_start = m.month_start - INTERVAL 1 MONTH
