WITH counted AS (SELECT *, count(*) OVER (PARTITION BY amenity) AS n FROM offers)
SELECT a.amenity AS amenity_a, b.amenity AS amenity_b, count(*) AS pair_count,
       a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT _id) FROM offers) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a._id = b._id AND a.amenity < b.amenity
GROUP BY a.amenity, b.amenity, a.n, b.n HAVING pair_count >= 3
