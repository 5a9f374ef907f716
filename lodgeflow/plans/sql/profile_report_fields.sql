WITH cells AS (
    FROM (SELECT name, property_type FROM listing_elemental)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT price['$numberDecimal'] AS price, number_of_reviews::VARCHAR AS number_of_reviews,
                 availability.availability_365::VARCHAR AS availability_365,
                 review_scores.review_scores_rating::VARCHAR AS review_scores_rating
          FROM listing_facts)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT cancellation_policy, country, market, host_name,
                 host_is_superhost::VARCHAR AS host_is_superhost,
                 host_listings_count::VARCHAR AS host_listings_count
          FROM dimensions)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
)
SELECT field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count
FROM cells GROUP BY ALL
UNION ALL
SELECT 'amenities', count(*), count(*) - count(amenities), count(*) FILTER (len(amenities) = 0),
       (SELECT count(DISTINCT label) FROM (SELECT unnest(amenities) AS label FROM dimensions))
FROM dimensions
