WITH visits AS (SELECT DISTINCT listing_id, reviewer_id FROM feed WHERE reviewer_id <> '')
SELECT a.listing_id,
       (row_number() OVER (PARTITION BY a.listing_id ORDER BY count(*) DESC, b.listing_id))::INT
           AS row_no,
       b.listing_id AS other_id, count(*) AS shared_reviewers
FROM visits a JOIN visits b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id
GROUP BY a.listing_id, b.listing_id HAVING shared_reviewers >= 2
QUALIFY row_no <= 5
