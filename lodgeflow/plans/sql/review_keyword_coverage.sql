SELECT market, count(*) AS review_count,
       count(*) FILTER (regexp_matches(lower(comments), 'clean|dirty|spotless'))
           AS cleanliness_count,
       count(*) FILTER (regexp_matches(lower(comments), 'noise|noisy|quiet')) AS noise_count,
       count(*) FILTER (regexp_matches(lower(comments), 'value|expensive')) AS value_count
FROM embedded JOIN dimensions USING (_id) WHERE market <> '' AND comments <> '' GROUP BY ALL
