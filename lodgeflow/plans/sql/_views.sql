-- Views that the statements in the sql folders share.
WITH amount_texts AS (
    SELECT unnest([price, cleaning_fee, extra_people, guests_included])['$numberDecimal'] AS text
    FROM listing_facts
    UNION SELECT price['$numberDecimal'] FROM fact_scrapes
), amounts AS (
    SELECT text, TRY_CAST(trim(text) AS DECIMAL(18, 2)) AS amount
    FROM amount_texts
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
), facts AS (
    SELECT f.* EXCLUDE (price), amount AS price,
           availability.availability_365, review_scores.review_scores_rating
    FROM listing_facts f LEFT JOIN amounts ON text = price['$numberDecimal']
), dimensions AS (
    SELECT * EXCLUDE (images, host, address), images.*, host.*, address.* FROM listing_dimensions
), listings AS (
    FROM listing_elemental JOIN dimensions USING (_id) JOIN facts USING (_id)
), families AS (
    SELECT _id, market, amenities,
           coalesce(len([a FOR a IN amenities IF regexp_matches(lower(a), 'wifi|internet')]), 0) > 0
               AS has_wifi,
           coalesce(len([a FOR a IN amenities IF contains(lower(a), 'breakfast')]), 0) > 0
               AS has_breakfast,
           coalesce(len([a FOR a IN amenities IF regexp_matches(lower(a), 'tv|television|cable')]), 0)
               > 0 AS has_cable_tv
    FROM dimensions
), offers AS (
    SELECT DISTINCT _id, lower(trim(label, ' ')) AS amenity
    FROM (SELECT _id, unnest(amenities) AS label FROM dimensions)
    WHERE trim(label, ' ') <> ''
), policies AS (
    SELECT _id, market, CASE
        WHEN lower(cancellation_policy) IN ('flexible', 'super_lenient_60') THEN 'flexible'
        WHEN lower(cancellation_policy) = 'moderate' THEN 'moderate'
        WHEN contains(lower(cancellation_policy), 'strict') THEN 'strict'
        ELSE 'other' END AS kind
    FROM dimensions
), scrapes AS (
    SELECT DISTINCT scrape_id, listing_id, last_scraped, delisted, amount AS price,
           number_of_reviews, availability.availability_365, review_scores.review_scores_rating
    FROM fact_scrapes LEFT JOIN amounts ON text = price['$numberDecimal']
), newest_scrapes AS (
    FROM scrapes WHERE last_scraped IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY last_scraped DESC, scrape_id DESC) = 1
), feed AS (
    SELECT DISTINCT * FROM review_feed
), embedded AS (
    SELECT _id, review_no::INT AS review_no, r.reviewer_id, r.date AS review_date, r.comments
    FROM (SELECT _id, generate_subscripts(reviews, 1) AS review_no, unnest(reviews) AS r
          FROM listing_facts)
    WHERE r IS NOT NULL
)
