WITH readings AS (
    SELECT listing_id, last_scraped, delisted FROM scrapes WHERE last_scraped IS NOT NULL
    QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY listing_id, last_scraped)
), changes AS (
    FROM readings
    QUALIFY delisted <> lag(delisted, 1, true) OVER (PARTITION BY listing_id ORDER BY last_scraped)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY last_scraped) AS change_no
    FROM changes
), monthly AS (
    SELECT market, date_trunc('month', last_scraped)::DATE AS month_start,
           count(*) FILTER (change_no = 1) AS entry_count,
           count(*) FILTER (change_no > 1 AND NOT delisted) AS return_count,
           count(*) FILTER (delisted) AS exit_count
    FROM numbered JOIN dimensions ON _id = listing_id WHERE market <> '' GROUP BY ALL
)
SELECT *, (sum(entry_count + return_count - exit_count)
           OVER (PARTITION BY market ORDER BY month_start))::BIGINT AS offered_count
FROM monthly
