SELECT _id, price::VARCHAR AS price_text, date_trunc('millisecond', last_scraped) AS last_scraped,
       len(reviews)::INT AS review_entries,
       date_trunc('millisecond', list_max([r.date FOR r IN reviews])) AS latest_review,
       reviews[1].comments AS first_comment
FROM facts
