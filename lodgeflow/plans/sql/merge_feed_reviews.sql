WITH old AS (SELECT DISTINCT _id AS listing_id, reviewer_id, review_date FROM embedded),
added AS (SELECT listing_id, reviewer_id, review_date FROM feed EXCEPT FROM old)
SELECT listing_id, count(*) FILTER (is_old) AS stored_count,
       count(*) FILTER (NOT is_old) AS added_count,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM (SELECT *, true AS is_old FROM old UNION ALL SELECT *, false FROM added)
GROUP BY ALL
