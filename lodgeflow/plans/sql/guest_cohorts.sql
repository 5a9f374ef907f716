WITH activity AS (
    SELECT reviewer_id, year(review_date) AS y,
           min(year(review_date)) OVER (PARTITION BY reviewer_id) AS cohort
    FROM (SELECT reviewer_id, review_date FROM feed
          UNION SELECT reviewer_id, review_date FROM embedded)
    WHERE reviewer_id <> '' AND review_date IS NOT NULL
)
SELECT cohort::INT AS cohort_year, (y - cohort)::INT AS years_since,
       count(DISTINCT reviewer_id) AS active_count, cohort_size
FROM activity
JOIN (SELECT cohort, count(DISTINCT reviewer_id) AS cohort_size FROM activity GROUP BY ALL)
    USING (cohort)
GROUP BY ALL
